-- Counts of dirt in the raw experiment table.
WITH copy_groups AS (
    SELECT count(*) AS c FROM experiment_events GROUP BY borrower_id, loan_balance, loan_status, int_rate, debt_to_income, credit_score, annual_income, prior_delinquency, recovery_amount, state, cohort_date, experiment_group, payment_made_flag, rolled_to_severe
),
key_groups AS (
    SELECT count(*) AS c FROM experiment_events WHERE borrower_id IS NOT NULL GROUP BY borrower_id
),
done AS (SELECT 1)
SELECT
    (SELECT count(*) FROM experiment_events) AS raw_rows,
    (SELECT count(*) FROM experiment_events WHERE borrower_id IS NULL) AS null_key_rows,
    (SELECT coalesce(sum(c - 1), 0)::BIGINT FROM copy_groups) AS exact_copy_rows,
    (SELECT coalesce(sum(c - 1), 0)::BIGINT FROM key_groups) AS repeated_key_rows,
    (SELECT count(*) FROM experiment_events WHERE credit_score IS NULL) AS missing_score_rows,
    (SELECT count(*) FROM experiment_events WHERE loan_balance IS NULL) AS missing_balance_rows,
    (SELECT count(*) FROM experiment_events WHERE annual_income IS NULL) AS missing_income_rows,
    (SELECT count(*) FROM experiment_events WHERE credit_score IS NULL AND loan_balance IS NULL AND annual_income IS NULL) AS all_three_missing_rows,
    (SELECT count(*) FROM experiment_events WHERE experiment_group IS NULL) AS null_label_rows,
    (SELECT count(*) FROM experiment_events WHERE experiment_group NOT IN ('control', 'treatment')) AS malformed_label_rows,
    (SELECT count(*) FROM experiment_events WHERE experiment_group NOT IN ('control', 'treatment')
        AND trim(lower(experiment_group), ' ') IN ('control', 'treatment')) AS fixable_label_rows
