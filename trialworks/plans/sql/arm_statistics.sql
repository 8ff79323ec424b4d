-- Per-arm statistics before pivoting, unrounded.
SELECT experiment_group, count(*) AS n,
       coalesce(sum(payment_made_flag), 0)::BIGINT AS conversions,
       coalesce(sum(rolled_to_severe), 0)::BIGINT AS severe_count,
       avg(payment_made_flag::DOUBLE) AS payment_rate,
       avg(rolled_to_severe::DOUBLE) AS severe_rate,
       avg(effective_recovery) AS avg_recovery,
       sum(effective_recovery) AS total_recovery
FROM enriched GROUP BY experiment_group
