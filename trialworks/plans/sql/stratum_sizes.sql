-- Late loans per score stratum (one row per loan id) and the exact arm sizes.
WITH {{late_loans}}
scored AS (
    SELECT CASE WHEN regexp_full_match(fico_range_low, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN trim(fico_range_low, ' ')::DOUBLE END AS score
    FROM pop
),
done AS (SELECT 1)
SELECT CASE WHEN score IS NULL THEN 'unknown' WHEN score >= 750 THEN 'prime' WHEN score >= 670 THEN 'near_prime' ELSE 'subprime' END AS fico_bucket,
       count(*) AS units, count(*) // 2 AS n_control, count(*) - count(*) // 2 AS n_treatment
FROM scored GROUP BY 1
