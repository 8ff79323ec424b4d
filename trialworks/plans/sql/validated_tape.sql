-- Distinct loan-file rows with copies and validation status.
WITH {{tape_number_rule}}
rows AS (
    SELECT id, member_id, loan_amnt, term, int_rate, grade, emp_title, annual_inc, issue_d, loan_status, purpose, addr_state, dti, delinq_2yrs, fico_range_low, fico_range_high, recoveries, "desc", count(*) AS copies,
           bool_or(
               (loan_amnt IS NOT NULL AND p_loan_amnt IS NULL) OR (int_rate IS NOT NULL AND p_int_rate IS NULL)
               OR (dti IS NOT NULL AND p_dti IS NULL) OR (fico_range_low IS NOT NULL AND p_fico_range_low IS NULL)
               OR (annual_inc IS NOT NULL AND p_annual_inc IS NULL) OR (delinq_2yrs IS NOT NULL AND p_delinq_2yrs IS NULL)
               OR (recoveries IS NOT NULL AND p_recoveries IS NULL)) AS bad_number
    FROM parsed_tape GROUP BY id, member_id, loan_amnt, term, int_rate, grade, emp_title, annual_inc, issue_d, loan_status, purpose, addr_state, dti, delinq_2yrs, fico_range_low, fico_range_high, recoveries, "desc"
),
versions AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_versions FROM rows),
done AS (SELECT 1)
SELECT id, member_id, loan_amnt, term, int_rate, grade, emp_title, annual_inc, issue_d, loan_status, purpose, addr_state, dti, delinq_2yrs, fico_range_low, fico_range_high, recoveries, "desc", copies,
       CASE WHEN NOT coalesce(regexp_full_match(trim(id, ' '), '[0-9]+'), false) THEN 'summary_line'
            WHEN n_versions > 1 THEN 'conflicting_id'
            WHEN bad_number THEN 'unparseable_number'
            ELSE 'clean' END AS status
FROM versions
