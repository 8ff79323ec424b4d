-- Exact nearest-rank percentiles of effective recovery per arm.
WITH qs AS (SELECT unnest([0.25, 0.5, 0.75, 0.9, 0.99]) AS q),
ranked AS (
    SELECT experiment_group, effective_recovery AS v,
           row_number() OVER (PARTITION BY experiment_group ORDER BY effective_recovery) AS rk,
           count(*) OVER (PARTITION BY experiment_group) AS n
    FROM enriched
),
done AS (SELECT 1)
SELECT experiment_group, q::DOUBLE AS q, min(v) AS value
FROM ranked JOIN qs ON rk >= ceil(q::DECIMAL(10, 6) * n)
GROUP BY experiment_group, q
