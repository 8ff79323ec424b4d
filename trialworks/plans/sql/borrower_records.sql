-- What each borrower has in the three tables.
WITH ids AS (
    SELECT borrower_id FROM experiment_events UNION SELECT borrower_id FROM outreach_contacts UNION SELECT borrower_id FROM event_corrections
)
SELECT borrower_id,
       (SELECT count(*) FROM experiment_events e WHERE e.borrower_id = ids.borrower_id) AS loads,
       borrower_id IN (SELECT borrower_id FROM staged) AS staged,
       (SELECT count(DISTINCT contact_id) FROM outreach_contacts o WHERE o.borrower_id = ids.borrower_id) AS contacts,
       (SELECT count(DISTINCT contact_id) FROM outreach_contacts o WHERE o.borrower_id = ids.borrower_id AND trim(lower(delivery_status), ' ') = 'delivered') AS delivered,
       (SELECT min(sent_at) FROM outreach_contacts o WHERE o.borrower_id = ids.borrower_id) AS first_sent_at,
       (SELECT max(sent_at) FROM outreach_contacts o WHERE o.borrower_id = ids.borrower_id) AS last_sent_at,
       (SELECT count(*) FROM event_corrections c WHERE c.borrower_id = ids.borrower_id) AS corrections,
       (SELECT max(corrected_at) FROM event_corrections c WHERE c.borrower_id = ids.borrower_id) AS last_corrected_at
FROM ids WHERE borrower_id IS NOT NULL
