-- Each correction with its version in its cell, the value it replaced and whether it is in force.
SELECT correction_id, borrower_id, column_name, new_value, corrected_at,
       row_number() OVER w::INTEGER AS version,
       lag(new_value) OVER w AS previous_value,
       row_number() OVER w = count(*) OVER (PARTITION BY borrower_id, column_name) AS in_force
FROM event_corrections
WINDOW w AS (PARTITION BY borrower_id, column_name ORDER BY corrected_at, correction_id)
