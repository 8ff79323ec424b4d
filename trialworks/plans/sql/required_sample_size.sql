-- Units per arm needed for an 8-point payment lift at 5% two-sided and 80% power.
WITH scoped AS (SELECT 'all' AS segment, * FROM enriched UNION ALL SELECT fico_tier, * FROM enriched),
base AS (
    SELECT segment,
           avg(CASE WHEN experiment_group = 'control' THEN payment_made_flag::DOUBLE END) AS p0,
           count(*) FILTER (WHERE experiment_group = 'control') AS n_control,
           count(*) FILTER (WHERE experiment_group = 'treatment') AS n_treatment
    FROM scoped GROUP BY segment
),
need AS (
    SELECT *, CASE WHEN p0 IS NOT NULL AND p0 + 0.08 <= 1 THEN
        ceil(power(1.959963984540054 * sqrt(2 * ((2 * p0 + 0.08) / 2) * (1 - (2 * p0 + 0.08) / 2))
                   + 0.8416212335729143 * sqrt(p0 * (1 - p0) + (p0 + 0.08) * (1 - (p0 + 0.08))), 2) / (0.08 * 0.08))::BIGINT
        END AS n_per_arm
    FROM base
),
done AS (SELECT 1)
SELECT segment, p0 AS baseline_rate, n_per_arm, n_control, n_treatment,
       CASE WHEN n_per_arm IS NOT NULL THEN n_control >= n_per_arm AND n_treatment >= n_per_arm END AS powered
FROM need
