-- Raw experiment rows with the corrections in force applied.
WITH winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY borrower_id, column_name ORDER BY corrected_at DESC, correction_id DESC) AS rn
        FROM event_corrections
    ) WHERE rn = 1
),
p AS (
    SELECT borrower_id,
        bool_or(column_name = 'credit_score') AS has_score, max(new_value) FILTER (WHERE column_name = 'credit_score') AS v_score,
        bool_or(column_name = 'loan_balance') AS has_balance, max(new_value) FILTER (WHERE column_name = 'loan_balance') AS v_balance,
        bool_or(column_name = 'annual_income') AS has_income, max(new_value) FILTER (WHERE column_name = 'annual_income') AS v_income,
        bool_or(column_name = 'recovery_amount') AS has_recovery, max(new_value) FILTER (WHERE column_name = 'recovery_amount') AS v_recovery,
        bool_or(column_name = 'experiment_group') AS has_group, max(new_value) FILTER (WHERE column_name = 'experiment_group') AS v_group
    FROM winners GROUP BY borrower_id
),
done AS (SELECT 1)
SELECT e.borrower_id,
    CASE WHEN has_balance THEN CASE WHEN regexp_full_match(v_balance, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(v_balance, ' ')::DOUBLE END ELSE e.loan_balance END AS loan_balance,
    e.loan_status, e.int_rate, e.debt_to_income,
    CASE WHEN has_score THEN CASE WHEN regexp_full_match(v_score, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(v_score, ' ')::DOUBLE END ELSE e.credit_score END AS credit_score,
    CASE WHEN has_income THEN CASE WHEN regexp_full_match(v_income, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(v_income, ' ')::DOUBLE END ELSE e.annual_income END AS annual_income,
    e.prior_delinquency,
    CASE WHEN has_recovery THEN CASE WHEN regexp_full_match(v_recovery, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(v_recovery, ' ')::DOUBLE END ELSE e.recovery_amount END AS recovery_amount,
    e.state, e.cohort_date,
    CASE WHEN has_group THEN v_group ELSE e.experiment_group END AS experiment_group,
    e.payment_made_flag, e.rolled_to_severe
FROM experiment_events e LEFT JOIN p ON p.borrower_id = e.borrower_id
