-- Latest version of each servicing event, type normalised, as CTEs.
latest_events AS (
    SELECT * EXCLUDE (rn, event_type), trim(lower(event_type), ' ') AS event_type FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time DESC) AS rn FROM servicing_events
    ) WHERE rn = 1
),
