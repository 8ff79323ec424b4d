-- Strict number parsing of loan-file text, as a CTE over loan_tape rows.
parsed_tape AS (
    SELECT *,
        CASE WHEN regexp_full_match(loan_amnt, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(loan_amnt, ' ')::DOUBLE END AS p_loan_amnt,
        CASE WHEN regexp_full_match(replace(int_rate, '%', ''), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(replace(int_rate, '%', ''), ' ')::DOUBLE END AS p_int_rate,
        CASE WHEN regexp_full_match(dti, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(dti, ' ')::DOUBLE END AS p_dti,
        CASE WHEN regexp_full_match(fico_range_low, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(fico_range_low, ' ')::DOUBLE END AS p_fico_range_low,
        CASE WHEN regexp_full_match(annual_inc, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(annual_inc, ' ')::DOUBLE END AS p_annual_inc,
        CASE WHEN regexp_full_match(delinq_2yrs, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(delinq_2yrs, ' ')::DOUBLE END AS p_delinq_2yrs,
        CASE WHEN regexp_full_match(recoveries, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(recoveries, ' ')::DOUBLE END AS p_recoveries
    FROM loan_tape
),
