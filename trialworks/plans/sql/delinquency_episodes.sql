-- Runs of updates with days past due, found as gaps and islands over each loan's whole history.
WITH events AS (
    SELECT * FROM servicing_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time DESC) = 1
),
numbered AS (
    SELECT loan_id, event_time, days_past_due, row_number() OVER loan AS n, lead(event_time) OVER loan AS next_time
    FROM events WHERE trim(lower(event_type), ' ') = 'dpd_update' AND days_past_due IS NOT NULL
    WINDOW loan AS (PARTITION BY loan_id ORDER BY event_time, event_id)
),
islands AS (SELECT *, n - row_number() OVER (PARTITION BY loan_id ORDER BY n) AS island FROM numbered WHERE days_past_due > 0)
SELECT loan_id, row_number() OVER (PARTITION BY loan_id ORDER BY island)::INT AS episode, min(event_time) AS started_at,
       max(event_time) AS last_seen_at, count(*) AS updates, max(days_past_due) AS peak_days_past_due,
       max(days_past_due) >= 60 AS reached_severe, arg_max(struct_pack(t := next_time), n).t AS cured_at
FROM islands GROUP BY loan_id, island
