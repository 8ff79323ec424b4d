-- Power of the pooled z-test to detect lifts of 1 to 15 points, overall and per credit tier.
WITH {{scope_payment_base}}
effects AS (SELECT round(0.01 * k, 2)::DOUBLE AS effect FROM range(1, 16) r(k)),
grid AS (
    SELECT s.segment, s.p0 AS baseline_rate, e.effect, s.n_control, s.n_treatment,
           (s.p0 * s.n_control + (s.p0 + e.effect) * s.n_treatment) / nullif(s.n_control + s.n_treatment, 0) AS pooled
    FROM scope_base s CROSS JOIN effects e
),
se AS (
    SELECT *,
           sqrt(pooled * (1.0 - pooled) * (1.0 / nullif(n_control, 0) + 1.0 / nullif(n_treatment, 0))) AS se0,
           sqrt(baseline_rate * (1.0 - baseline_rate) / nullif(n_control, 0)
                + (baseline_rate + effect) * (1.0 - (baseline_rate + effect)) / nullif(n_treatment, 0)) AS se1
    FROM grid
),
bounds AS (
    SELECT *, (1.959963984540054 * se0 - effect) / nullif(se1, 0) AS above,
              (-1.959963984540054 * se0 - effect) / nullif(se1, 0) AS below
    FROM se
),
done AS (SELECT 1)
SELECT segment, baseline_rate, effect, n_control, n_treatment,
       CASE WHEN n_control > 0 AND n_treatment > 0 AND baseline_rate IS NOT NULL AND baseline_rate + effect <= 1
            THEN (1.0 - (CASE WHEN above >= 0 THEN 1.0 - (exp(-abs(above) * abs(above) / 2.0) / sqrt(2.0 * pi()) * (1.0 / (1.0 + 0.2316419 * abs(above))) * (0.319381530 + (1.0 / (1.0 + 0.2316419 * abs(above))) * (-0.356563782 + (1.0 / (1.0 + 0.2316419 * abs(above))) * (1.781477937 + (1.0 / (1.0 + 0.2316419 * abs(above))) * (-1.821255978 + (1.0 / (1.0 + 0.2316419 * abs(above))) * 1.330274429))))) ELSE (exp(-abs(above) * abs(above) / 2.0) / sqrt(2.0 * pi()) * (1.0 / (1.0 + 0.2316419 * abs(above))) * (0.319381530 + (1.0 / (1.0 + 0.2316419 * abs(above))) * (-0.356563782 + (1.0 / (1.0 + 0.2316419 * abs(above))) * (1.781477937 + (1.0 / (1.0 + 0.2316419 * abs(above))) * (-1.821255978 + (1.0 / (1.0 + 0.2316419 * abs(above))) * 1.330274429))))) END)) + (CASE WHEN below >= 0 THEN 1.0 - (exp(-abs(below) * abs(below) / 2.0) / sqrt(2.0 * pi()) * (1.0 / (1.0 + 0.2316419 * abs(below))) * (0.319381530 + (1.0 / (1.0 + 0.2316419 * abs(below))) * (-0.356563782 + (1.0 / (1.0 + 0.2316419 * abs(below))) * (1.781477937 + (1.0 / (1.0 + 0.2316419 * abs(below))) * (-1.821255978 + (1.0 / (1.0 + 0.2316419 * abs(below))) * 1.330274429))))) ELSE (exp(-abs(below) * abs(below) / 2.0) / sqrt(2.0 * pi()) * (1.0 / (1.0 + 0.2316419 * abs(below))) * (0.319381530 + (1.0 / (1.0 + 0.2316419 * abs(below))) * (-0.356563782 + (1.0 / (1.0 + 0.2316419 * abs(below))) * (1.781477937 + (1.0 / (1.0 + 0.2316419 * abs(below))) * (-1.821255978 + (1.0 / (1.0 + 0.2316419 * abs(below))) * 1.330274429))))) END) END AS power
FROM bounds
