-- Arm counts, treatment share and imbalance per credit tier.
WITH c AS (
    SELECT fico_tier, count(*) FILTER (WHERE experiment_group = 'control') AS n_control,
           count(*) FILTER (WHERE experiment_group = 'treatment') AS n_treatment
    FROM enriched GROUP BY fico_tier
),
done AS (SELECT 1)
SELECT fico_tier, n_control, n_treatment, n_treatment::DOUBLE / (n_control + n_treatment) AS treatment_share,
       n_treatment - n_control AS imbalance
FROM c
