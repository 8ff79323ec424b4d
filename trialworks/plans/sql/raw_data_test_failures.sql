-- The three data tests on the raw experiment table, where they can fail.
SELECT 'unique' AS test_name, 'borrower_id' AS column_name, borrower_id AS bad_value, count(*) AS failures
FROM experiment_events WHERE borrower_id IS NOT NULL GROUP BY borrower_id HAVING count(*) > 1
UNION ALL
SELECT 'not_null', 'borrower_id', NULL, count(*) FROM experiment_events WHERE borrower_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'accepted_values', 'experiment_group', experiment_group, count(*)
FROM experiment_events WHERE experiment_group IS NOT NULL AND experiment_group NOT IN ('control', 'treatment')
GROUP BY experiment_group
