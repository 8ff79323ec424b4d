-- Smallest lift each scope can detect at 5% two-sided and 80% power, by 21 bisection steps.
WITH RECURSIVE {{scope_payment_base}}
search AS (
    SELECT segment, p0, least(n_control, n_treatment) AS n, 0 AS step, 0.0::DOUBLE AS lo, (1.0 - p0)::DOUBLE AS hi
    FROM scope_base
    UNION ALL
    SELECT segment, p0, n, step + 1,
           CASE WHEN fits THEN lo ELSE mid END,
           CASE WHEN fits THEN mid ELSE hi END
    FROM (
        SELECT *, (lo + hi) / 2.0 AS mid,
               coalesce(
                   CASE WHEN p0 IS NOT NULL AND p0 + (lo + hi) / 2.0 <= 1 AND (lo + hi) / 2.0 > 0 THEN
                       ceil(power(1.959963984540054 * sqrt(2.0 * ((p0 + p0 + (lo + hi) / 2.0) / 2.0) * (1.0 - (p0 + p0 + (lo + hi) / 2.0) / 2.0))
                                  + 0.8416212335729143 * sqrt(p0 * (1.0 - p0) + (p0 + (lo + hi) / 2.0) * (1.0 - (p0 + (lo + hi) / 2.0))), 2)
                            / (((lo + hi) / 2.0) * ((lo + hi) / 2.0))) <= n
                   END, false) AS fits
        FROM search WHERE step < 21
    )
),
at_top AS (
    SELECT segment,
           coalesce(CASE WHEN p0 IS NOT NULL AND 1.0 - p0 > 0 THEN
               ceil(power(1.959963984540054 * sqrt(2.0 * ((p0 + 1.0) / 2.0) * (1.0 - (p0 + 1.0) / 2.0))
                          + 0.8416212335729143 * sqrt(p0 * (1.0 - p0) + 1.0 * (1.0 - 1.0)), 2)
                    / ((1.0 - p0) * (1.0 - p0))) <= least(n_control, n_treatment) END, false) AS top_fits
    FROM scope_base
),
done AS (SELECT 1)
SELECT s.segment, s.p0 AS baseline_rate, s.n AS n_min,
       CASE WHEN s.p0 IS NOT NULL AND s.n > 0 AND t.top_fits THEN s.hi END AS mde
FROM search s JOIN at_top t USING (segment)
WHERE s.step = 21
