-- Every loan-file row with its numeric text parsed.
WITH {{tape_number_rule}}
done AS (SELECT 1)
SELECT id, p_loan_amnt AS loan_amnt, p_int_rate AS int_rate, p_dti AS dti, p_fico_range_low AS fico_range_low,
       p_annual_inc AS annual_inc, p_delinq_2yrs AS delinq_2yrs, coalesce(p_recoveries, 0.0) AS recoveries
FROM parsed_tape
