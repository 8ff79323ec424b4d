-- Standardised mean differences of pre-treatment covariates.
WITH long AS (
    SELECT experiment_group, 'loan_balance' AS covariate, loan_balance AS v FROM enriched
    UNION ALL SELECT experiment_group, 'credit_score', credit_score FROM enriched
    UNION ALL SELECT experiment_group, 'debt_to_income', debt_to_income FROM enriched
    UNION ALL SELECT experiment_group, 'annual_income', annual_income FROM enriched
    UNION ALL SELECT experiment_group, 'prior_delinquency', prior_delinquency FROM enriched
),
s AS (
    SELECT covariate,
           avg(v) FILTER (WHERE experiment_group = 'control') AS mean_control,
           avg(v) FILTER (WHERE experiment_group = 'treatment') AS mean_treatment,
           stddev_samp(v) FILTER (WHERE experiment_group = 'control') AS sd_control,
           stddev_samp(v) FILTER (WHERE experiment_group = 'treatment') AS sd_treatment
    FROM long GROUP BY covariate
),
done AS (SELECT 1)
SELECT covariate, mean_control, mean_treatment, sd_control, sd_treatment,
       (mean_treatment - mean_control) / nullif(sqrt((sd_control * sd_control + sd_treatment * sd_treatment) / 2), 0) AS smd,
       coalesce(abs((mean_treatment - mean_control) / nullif(sqrt((sd_control * sd_control + sd_treatment * sd_treatment) / 2), 0)) > 0.1, false) AS imbalanced
FROM s
