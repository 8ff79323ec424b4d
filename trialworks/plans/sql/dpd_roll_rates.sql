-- Transitions between days-past-due buckets of consecutive updates per loan.
WITH {{latest_servicing}}
updates AS (
    SELECT loan_id, event_time, event_id,
           CASE WHEN days_past_due >= 90 THEN '90+' WHEN days_past_due >= 60 THEN '60-89'
                WHEN days_past_due >= 30 THEN '30-59' ELSE '0-29' END AS bucket
    FROM latest_events WHERE event_type = 'dpd_update' AND days_past_due IS NOT NULL
),
pairs AS (
    SELECT bucket AS from_bucket, lead(bucket) OVER (PARTITION BY loan_id ORDER BY event_time, event_id) AS to_bucket FROM updates
),
counts AS (SELECT from_bucket, to_bucket, count(*) AS transitions FROM pairs WHERE to_bucket IS NOT NULL GROUP BY ALL),
done AS (SELECT 1)
SELECT from_bucket, to_bucket, transitions, transitions::DOUBLE / sum(transitions) OVER (PARTITION BY from_bucket) AS share FROM counts
