-- Outcomes by the sequence of delivered contacts.
WITH sent AS (SELECT DISTINCT * FROM outreach_contacts),
sequences AS (
    SELECT borrower_id, string_agg(trim(lower(channel), ' '), '>' ORDER BY sent_at, contact_id) AS contact_sequence
    FROM sent
    WHERE trim(lower(delivery_status), ' ') = 'delivered' AND trim(lower(channel), ' ') IN ('email', 'sms', 'call')
    GROUP BY borrower_id
)
SELECT coalesce(contact_sequence, '') AS contact_sequence, experiment_group, count(*) AS borrowers, avg(payment_made_flag) AS payment_rate,
       avg(rolled_to_severe) AS severe_rate, avg(effective_recovery) AS avg_recovery
FROM enriched LEFT JOIN sequences USING (borrower_id)
GROUP BY ALL
