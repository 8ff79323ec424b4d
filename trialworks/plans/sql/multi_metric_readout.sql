-- Payment, severe-roll and recovery tested side by side.
WITH s AS (
    SELECT
        count(*) FILTER (WHERE experiment_group = 'control') AS n0,
        count(*) FILTER (WHERE experiment_group = 'treatment') AS n1,
        coalesce(sum(payment_made_flag) FILTER (WHERE experiment_group = 'control'), 0) AS px0,
        coalesce(sum(payment_made_flag) FILTER (WHERE experiment_group = 'treatment'), 0) AS px1,
        avg(payment_made_flag::DOUBLE) FILTER (WHERE experiment_group = 'control') AS pm0,
        avg(payment_made_flag::DOUBLE) FILTER (WHERE experiment_group = 'treatment') AS pm1,
        coalesce(sum(rolled_to_severe) FILTER (WHERE experiment_group = 'control'), 0) AS sx0,
        coalesce(sum(rolled_to_severe) FILTER (WHERE experiment_group = 'treatment'), 0) AS sx1,
        avg(rolled_to_severe::DOUBLE) FILTER (WHERE experiment_group = 'control') AS sm0,
        avg(rolled_to_severe::DOUBLE) FILTER (WHERE experiment_group = 'treatment') AS sm1,
        avg(effective_recovery) FILTER (WHERE experiment_group = 'control') AS rm0,
        avg(effective_recovery) FILTER (WHERE experiment_group = 'treatment') AS rm1,
        var_samp(effective_recovery) FILTER (WHERE experiment_group = 'control') AS rv0,
        var_samp(effective_recovery) FILTER (WHERE experiment_group = 'treatment') AS rv1
    FROM enriched
),
rows AS (
    SELECT 'payment' AS metric, pm0 AS control_value, pm1 AS treatment_value, pm1 - pm0 AS difference,
           sqrt(((px0 + px1)::DOUBLE / nullif(n0 + n1, 0)) * (1 - (px0 + px1)::DOUBLE / nullif(n0 + n1, 0))
                * (1.0::DOUBLE / nullif(n0, 0) + 1.0::DOUBLE / nullif(n1, 0))) AS std_error
    FROM s
    UNION ALL
    SELECT 'severe', sm0, sm1, sm1 - sm0,
           sqrt(((sx0 + sx1)::DOUBLE / nullif(n0 + n1, 0)) * (1 - (sx0 + sx1)::DOUBLE / nullif(n0 + n1, 0))
                * (1.0::DOUBLE / nullif(n0, 0) + 1.0::DOUBLE / nullif(n1, 0)))
    FROM s
    UNION ALL
    SELECT 'recovery', rm0, rm1, rm1 - rm0,
           CASE WHEN n0 >= 2 AND n1 >= 2 THEN sqrt(rv0 / n0 + rv1 / n1) END
    FROM s
),
done AS (SELECT 1)
SELECT metric, control_value, treatment_value, difference, std_error,
       difference / nullif(std_error, 0) AS z_score,
       coalesce(abs(difference / nullif(std_error, 0)) > 1.96, false) AS significant
FROM rows
