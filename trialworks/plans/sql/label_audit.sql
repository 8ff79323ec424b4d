-- Every distinct raw arm label with its count, normalised form and acceptance.
SELECT experiment_group AS raw_label, count(*) AS row_count,
       trim(lower(experiment_group), ' ') AS normalised,
       coalesce(trim(lower(experiment_group), ' ') IN ('control', 'treatment'), false) AS accepted
FROM experiment_events GROUP BY experiment_group
