-- Control payment rate and units per arm, overall ('all') and per credit tier, as a CTE.
scope_base AS (
    SELECT segment,
           avg(CASE WHEN experiment_group = 'control' THEN payment_made_flag::DOUBLE END) AS p0,
           count(*) FILTER (WHERE experiment_group = 'control') AS n_control,
           count(*) FILTER (WHERE experiment_group = 'treatment') AS n_treatment
    FROM (SELECT 'all' AS segment, * FROM enriched UNION ALL SELECT fico_tier, * FROM enriched)
    GROUP BY segment
),
