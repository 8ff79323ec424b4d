-- Parse profile of each numeric text column of the loan file.
WITH {{tape_number_rule}}
done AS (SELECT 1)
SELECT 'loan_amnt' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE loan_amnt IS NULL) AS null_rows,
       count(*) FILTER (WHERE loan_amnt IS NOT NULL AND p_loan_amnt IS NULL) AS unparseable_rows, count(p_loan_amnt) AS parsed_rows,
       min(p_loan_amnt) AS min_value, max(p_loan_amnt) AS max_value FROM parsed_tape
UNION ALL
SELECT 'int_rate' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE int_rate IS NULL) AS null_rows,
       count(*) FILTER (WHERE int_rate IS NOT NULL AND p_int_rate IS NULL) AS unparseable_rows, count(p_int_rate) AS parsed_rows,
       min(p_int_rate) AS min_value, max(p_int_rate) AS max_value FROM parsed_tape
UNION ALL
SELECT 'dti' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE dti IS NULL) AS null_rows,
       count(*) FILTER (WHERE dti IS NOT NULL AND p_dti IS NULL) AS unparseable_rows, count(p_dti) AS parsed_rows,
       min(p_dti) AS min_value, max(p_dti) AS max_value FROM parsed_tape
UNION ALL
SELECT 'fico_range_low' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE fico_range_low IS NULL) AS null_rows,
       count(*) FILTER (WHERE fico_range_low IS NOT NULL AND p_fico_range_low IS NULL) AS unparseable_rows, count(p_fico_range_low) AS parsed_rows,
       min(p_fico_range_low) AS min_value, max(p_fico_range_low) AS max_value FROM parsed_tape
UNION ALL
SELECT 'annual_inc' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE annual_inc IS NULL) AS null_rows,
       count(*) FILTER (WHERE annual_inc IS NOT NULL AND p_annual_inc IS NULL) AS unparseable_rows, count(p_annual_inc) AS parsed_rows,
       min(p_annual_inc) AS min_value, max(p_annual_inc) AS max_value FROM parsed_tape
UNION ALL
SELECT 'delinq_2yrs' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE delinq_2yrs IS NULL) AS null_rows,
       count(*) FILTER (WHERE delinq_2yrs IS NOT NULL AND p_delinq_2yrs IS NULL) AS unparseable_rows, count(p_delinq_2yrs) AS parsed_rows,
       min(p_delinq_2yrs) AS min_value, max(p_delinq_2yrs) AS max_value FROM parsed_tape
UNION ALL
SELECT 'recoveries' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE recoveries IS NULL) AS null_rows,
       count(*) FILTER (WHERE recoveries IS NOT NULL AND p_recoveries IS NULL) AS unparseable_rows, count(p_recoveries) AS parsed_rows,
       min(p_recoveries) AS min_value, max(p_recoveries) AS max_value FROM parsed_tape
