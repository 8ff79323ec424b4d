-- Outcome flags counting only rows at most 7 days late.
WITH counted AS (
    SELECT * FROM servicing_events WHERE epoch_us(ingest_time) - epoch_us(event_time) <= 7::BIGINT * 86400 * 1000000
),
latest_events AS (
    SELECT * EXCLUDE (rn, event_type), trim(lower(event_type), ' ') AS event_type FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time DESC) AS rn FROM counted
    ) WHERE rn = 1
),
done AS (SELECT 1)
SELECT loan_id,
    max(CASE WHEN event_type = 'payment' AND amount > 0 AND event_time >= TIMESTAMP '2019-01-01' AND event_time < TIMESTAMP '2019-04-01' THEN 1 ELSE 0 END)::INTEGER AS payment_made_flag,
    max(CASE WHEN event_type = 'dpd_update' AND days_past_due >= 60 AND event_time >= TIMESTAMP '2019-01-01' AND event_time < TIMESTAMP '2019-04-01' THEN 1 ELSE 0 END)::INTEGER AS rolled_to_severe,
    coalesce(sum(amount) FILTER (WHERE event_type = 'payment' AND event_time >= TIMESTAMP '2019-01-01' AND event_time < TIMESTAMP '2019-04-01'), 0.0) AS total_paid,
    count(*) FILTER (WHERE event_type = 'contact' AND event_time >= TIMESTAMP '2019-01-01' AND event_time < TIMESTAMP '2019-04-01') AS contacts
FROM latest_events GROUP BY loan_id
