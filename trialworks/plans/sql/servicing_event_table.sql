-- One row per event id, from its row with the latest ingest time.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time DESC) AS rn FROM servicing_events
) WHERE rn = 1
