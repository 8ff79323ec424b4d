-- Report 4: size and rates per credit tier and arm.
SELECT fico_tier, experiment_group, count(*) AS n,
       round(avg(payment_made_flag::DOUBLE)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS payment_rate,
       round(avg(rolled_to_severe::DOUBLE)::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS severe_rate
FROM enriched
GROUP BY fico_tier, experiment_group
ORDER BY fico_tier, experiment_group
