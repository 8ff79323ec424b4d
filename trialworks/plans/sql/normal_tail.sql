-- Abramowitz and Stegun 26.2.17 tail of the standard normal: expects a CTE z_values(scope, z).
p_values AS (
    SELECT *, CASE WHEN z IS NULL THEN NULL ELSE
        2.0 * exp(-abs(z) * abs(z) / 2.0) / sqrt(2.0 * pi()) * (
            (1.0 / (1.0 + 0.2316419 * abs(z))) * (0.319381530
            + (1.0 / (1.0 + 0.2316419 * abs(z))) * (-0.356563782
            + (1.0 / (1.0 + 0.2316419 * abs(z))) * (1.781477937
            + (1.0 / (1.0 + 0.2316419 * abs(z))) * (-1.821255978
            + (1.0 / (1.0 + 0.2316419 * abs(z))) * 1.330274429))))) END AS p_value
    FROM z_values
),
