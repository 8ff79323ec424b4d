-- Late loans without a payment in the observation window, with the latest of each kind of event before its end.
WITH {{latest_servicing}}
{{late_loans}}
number AS (SELECT ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS rule),
loans AS (
    SELECT id, loan_status,
        CASE WHEN regexp_full_match(loan_amnt, rule) THEN trim(loan_amnt, ' ')::DOUBLE END AS balance,
        CASE WHEN regexp_full_match(fico_range_low, rule) THEN trim(fico_range_low, ' ')::DOUBLE END AS score
    FROM pop, number
),
seen AS (SELECT *, row_number() OVER (ORDER BY event_time, event_id) AS turn FROM latest_events WHERE event_time < TIMESTAMP '2019-04-01')
SELECT id AS loan_id, loan_status, balance AS loan_balance,
    CASE WHEN score IS NULL THEN 'unknown' WHEN score >= 750 THEN 'prime' WHEN score >= 670 THEN 'near_prime' ELSE 'subprime' END AS fico_bucket,
    (SELECT days_past_due FROM seen WHERE loan_id = id AND event_type = 'dpd_update' AND days_past_due IS NOT NULL ORDER BY turn DESC LIMIT 1) AS days_past_due,
    (SELECT max(event_time) FROM seen WHERE loan_id = id AND event_type = 'payment' AND amount > 0) AS last_payment_at,
    (SELECT count(*) FROM seen WHERE loan_id = id AND event_type = 'contact') AS contacts,
    (SELECT event_time FROM seen WHERE loan_id = id AND event_type = 'contact' ORDER BY turn DESC LIMIT 1) AS last_contact_at,
    (SELECT lower(trim(channel, ' ')) FROM seen WHERE loan_id = id AND event_type = 'contact' ORDER BY turn DESC LIMIT 1) AS last_channel
FROM loans
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE loan_id = id AND event_type = 'payment' AND amount > 0 AND event_time >= TIMESTAMP '2019-01-01')
