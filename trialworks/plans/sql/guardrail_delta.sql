-- The guardrail on its own.
WITH rates AS (
    SELECT avg(CASE WHEN experiment_group = 'control' THEN rolled_to_severe::DOUBLE END) AS s0,
           avg(CASE WHEN experiment_group = 'treatment' THEN rolled_to_severe::DOUBLE END) AS s1
    FROM enriched
),
done AS (SELECT 1)
SELECT s0 AS severe_rate_control, s1 AS severe_rate_treatment, s1 - s0 AS severe_delta,
       s0 * 1.05 AS guardrail_limit, s1 <= s0 * 1.05 AS guardrail_passed
FROM rates
