-- Weekly cumulative share of late loans with a first payment since the window opened.
WITH {{latest_servicing}}
loans AS (SELECT DISTINCT * FROM loan_tape WHERE loan_status IN ('Late (16-30 days)', 'Late (31-120 days)')),
firsts AS (
    SELECT loan_id, min(event_time) AS first_payment FROM latest_events
    WHERE event_type = 'payment' AND amount > 0 AND event_time >= TIMESTAMP '2019-01-01' GROUP BY loan_id
),
weeks AS (SELECT unnest(range(1, 14)) AS week),
done AS (SELECT 1)
SELECT l.loan_status, w.week::INTEGER AS week, count(*) AS loans,
       count(*) FILTER (WHERE f.first_payment < TIMESTAMP '2019-01-01' + to_days((7 * w.week)::INTEGER)) AS cured,
       count(*) FILTER (WHERE f.first_payment < TIMESTAMP '2019-01-01' + to_days((7 * w.week)::INTEGER))::DOUBLE / count(*) AS cure_share
FROM loans l CROSS JOIN weeks w LEFT JOIN firsts f ON f.loan_id = l.id
GROUP BY l.loan_status, w.week
