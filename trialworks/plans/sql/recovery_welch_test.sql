-- Welch test of the mean effective recovery between arms.
WITH m AS (
    SELECT count(*) FILTER (WHERE experiment_group = 'control') AS n0,
           count(*) FILTER (WHERE experiment_group = 'treatment') AS n1,
           avg(effective_recovery) FILTER (WHERE experiment_group = 'control') AS m0,
           avg(effective_recovery) FILTER (WHERE experiment_group = 'treatment') AS m1,
           var_samp(effective_recovery) FILTER (WHERE experiment_group = 'control') AS v0,
           var_samp(effective_recovery) FILTER (WHERE experiment_group = 'treatment') AS v1
    FROM enriched
),
w AS (SELECT *, m1 - m0 AS diff,
             CASE WHEN n0 >= 2 AND n1 >= 2 THEN sqrt(v0 / n0 + v1 / n1) END AS se FROM m),
done AS (SELECT 1)
SELECT n0 AS n_control, n1 AS n_treatment, m0 AS mean_control, m1 AS mean_treatment, diff, se,
       diff / nullif(se, 0) AS t_stat,
       CASE WHEN se <> 0 THEN power(se, 4) / (power(v0 / n0, 2) / (n0 - 1) + power(v1 / n1, 2) / (n1 - 1)) END AS df,
       diff - 1.96 * se AS ci_lower, diff + 1.96 * se AS ci_upper,
       coalesce(abs(diff / nullif(se, 0)) > 1.96, false) AS significant
FROM w
