-- Failing rows and values of each test that the input tables should pass.
WITH failing AS (
    SELECT 'experiment_events' AS table_name, 'borrower_id' AS column_name, 'unique' AS test_name, borrower_id AS value
    FROM experiment_events WHERE borrower_id IN (SELECT borrower_id FROM experiment_events GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'experiment_events', 'borrower_id', 'not_null', NULL FROM experiment_events WHERE borrower_id IS NULL
    UNION ALL SELECT 'experiment_events', 'experiment_group', 'accepted_values', experiment_group FROM experiment_events WHERE experiment_group NOT IN ('control', 'treatment')
    UNION ALL SELECT 'loan_tape', 'id', 'unique', id FROM loan_tape WHERE id IN (SELECT id FROM loan_tape GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'loan_tape', 'id', 'not_null', NULL FROM loan_tape WHERE id IS NULL
    UNION ALL SELECT 'loan_tape', 'addr_state', 'not_null', NULL FROM loan_tape WHERE addr_state IS NULL
    UNION ALL SELECT 'servicing_events', 'event_type', 'accepted_values', event_type FROM servicing_events WHERE event_type NOT IN ('payment', 'dpd_update', 'contact')
    UNION ALL SELECT 'servicing_events', 'loan_id', 'relationships', loan_id FROM servicing_events s WHERE loan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loan_tape WHERE id = s.loan_id)
    UNION ALL SELECT 'event_corrections', 'borrower_id', 'relationships', borrower_id FROM event_corrections c
    WHERE borrower_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM experiment_events WHERE borrower_id = c.borrower_id)
),
declared AS (
    SELECT unnest(['experiment_events', 'experiment_events', 'experiment_events', 'loan_tape', 'loan_tape', 'loan_tape', 'servicing_events', 'servicing_events', 'event_corrections']) AS table_name,
        unnest(['borrower_id', 'borrower_id', 'experiment_group', 'id', 'id', 'addr_state', 'event_type', 'loan_id', 'borrower_id']) AS column_name,
        unnest(['unique', 'not_null', 'accepted_values', 'unique', 'not_null', 'not_null', 'accepted_values', 'relationships', 'relationships']) AS test_name
)
SELECT table_name, column_name, test_name, count(f.test_name) AS failing_rows, count(DISTINCT value) AS failing_values, count(f.test_name) = 0 AS passed
FROM declared LEFT JOIN failing f USING (table_name, column_name, test_name) GROUP BY ALL
