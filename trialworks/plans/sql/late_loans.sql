pop AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY "member_id" ASC NULLS LAST, "loan_amnt" ASC NULLS LAST, "term" ASC NULLS LAST, "int_rate" ASC NULLS LAST, "grade" ASC NULLS LAST, "emp_title" ASC NULLS LAST, "annual_inc" ASC NULLS LAST, "issue_d" ASC NULLS LAST, "loan_status" ASC NULLS LAST, "purpose" ASC NULLS LAST, "addr_state" ASC NULLS LAST, "dti" ASC NULLS LAST, "delinq_2yrs" ASC NULLS LAST, "fico_range_low" ASC NULLS LAST, "fico_range_high" ASC NULLS LAST, "recoveries" ASC NULLS LAST, "desc" ASC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM loan_tape WHERE loan_status IN ('Late (16-30 days)', 'Late (31-120 days)'))
    ) WHERE rn = 1
),
