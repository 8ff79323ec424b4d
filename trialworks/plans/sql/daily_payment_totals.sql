-- Daily payments counted within their day's end plus 3 days, latest counted version per event.
WITH counted AS (
    SELECT * FROM servicing_events
    WHERE trim(lower(event_type), ' ') = 'payment' AND ingest_time < event_time::DATE + INTERVAL 4 DAY
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time DESC) AS rn FROM counted) WHERE rn = 1
),
done AS (SELECT 1)
SELECT event_time::DATE AS day, count(*) AS payments, sum(amount) AS amount_total, count(DISTINCT loan_id) AS loans
FROM latest GROUP BY 1
