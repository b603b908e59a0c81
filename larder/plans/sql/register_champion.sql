WITH winners AS (FROM (${select_champion}) WHERE run_id IS NOT NULL)
SELECT * REPLACE (
    if(experiment_id IN (SELECT experiment_id FROM winners), nullif(alias_name, 'champion'), alias_name)
        AS alias_name
), false AS is_new
FROM model_versions
UNION ALL
SELECT NULL, experiment_id,
    1 + coalesce((SELECT max(version_no) FROM model_versions WHERE experiment_id = w.experiment_id), 0),
    run_id, 'champion', true
FROM winners w
