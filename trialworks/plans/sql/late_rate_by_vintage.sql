-- Share of distinct loans in early delinquency per origination year and state.
WITH loans AS (
    SELECT DISTINCT * FROM loan_tape WHERE coalesce(regexp_full_match(trim(id, ' '), '[0-9]+'), false)
),
done AS (SELECT 1)
SELECT CASE WHEN regexp_full_match(issue_d, '[A-Za-z]{3}-[0-9]{4}') THEN year(try_strptime(issue_d, '%b-%Y'))::INTEGER END AS issue_year,
       addr_state, count(*) AS loans,
       count(*) FILTER (WHERE loan_status IN ('Late (16-30 days)', 'Late (31-120 days)')) AS late_loans,
       count(*) FILTER (WHERE loan_status IN ('Late (16-30 days)', 'Late (31-120 days)'))::DOUBLE / count(*) AS late_share
FROM loans GROUP BY ALL
