-- Chi-square test of staged arm sizes against a 50/50 split.
WITH scoped AS (SELECT 'all' AS scope, * FROM enriched UNION ALL SELECT fico_tier, * FROM enriched),
c AS (
    SELECT scope, count(*) FILTER (WHERE experiment_group = 'control') AS n0,
           count(*) FILTER (WHERE experiment_group = 'treatment') AS n1
    FROM scoped GROUP BY scope
),
chi AS (SELECT *, (power(n0 - (n0 + n1) / 2.0, 2) + power(n1 - (n0 + n1) / 2.0, 2)) / nullif((n0 + n1) / 2.0, 0) AS chi_square FROM c),
z_values AS (SELECT scope, sqrt(chi_square) AS z, n0, n1, chi_square FROM chi),
{{normal_tail}}
done AS (SELECT 1)
SELECT scope, n0 AS n_control, n1 AS n_treatment, chi_square, p_value, coalesce(p_value < 0.001, false) AS srm_detected
FROM p_values
