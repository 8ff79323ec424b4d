-- Payment lift with variance reduced by the credit score (CUPED).
WITH obs AS (
    SELECT experiment_group = 'treatment' AS t, payment_made_flag::DOUBLE AS y, credit_score AS x
    FROM enriched
    WHERE payment_made_flag IS NOT NULL AND credit_score IS NOT NULL AND experiment_group IN ('control', 'treatment')
),
pooled AS (SELECT covar_pop(x, y) / var_pop(x) AS theta, avg(x) AS mx FROM obs),
arms AS (
    SELECT count(*) FILTER (WHERE NOT t) AS n0, count(*) FILTER (WHERE t) AS n1,
           avg(y) FILTER (WHERE NOT t) AS my0, avg(y) FILTER (WHERE t) AS my1,
           avg(x) FILTER (WHERE NOT t) AS mx0, avg(x) FILTER (WHERE t) AS mx1,
           var_samp(y) FILTER (WHERE NOT t) AS vy0, var_samp(y) FILTER (WHERE t) AS vy1,
           var_samp(y - p.theta * x) FILTER (WHERE NOT t) AS va0, var_samp(y - p.theta * x) FILTER (WHERE t) AS va1
    FROM obs, pooled p
),
r AS (
    SELECT p.theta, my1 - my0 AS lift, sqrt(vy0 / n0 + vy1 / n1) AS se,
           (my1 - my0) - p.theta * (mx1 - mx0) AS adjusted_lift, sqrt(va0 / n0 + va1 / n1) AS adjusted_se
    FROM arms, pooled p
),
done AS (SELECT 1)
SELECT 'payment_made_flag' AS metric, 'credit_score' AS covariate, theta, lift, se, adjusted_lift, adjusted_se,
       1.0 - (adjusted_se * adjusted_se) / (se * se) AS variance_reduction,
       adjusted_lift / nullif(adjusted_se, 0) AS adjusted_z,
       adjusted_lift - 1.96 * adjusted_se AS ci_lower, adjusted_lift + 1.96 * adjusted_se AS ci_upper,
       coalesce(abs(adjusted_lift / nullif(adjusted_se, 0)) > 1.96, false) AS significant
FROM r
