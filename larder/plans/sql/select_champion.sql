WITH experiments AS (
    SELECT experiment_id,
        first(data_sha256 ORDER BY started_at DESC, run_id DESC) FILTER (data_sha256 NOTNULL)
            AS current_data
    FROM experiment_runs GROUP BY experiment_id
), compared AS (
    FROM experiment_runs WHERE coalesce(run_role, '') NOT IN ('champion', 'text-dropout-sweep')
), narrowed AS (
    SELECT *, EXISTS (
        FROM compared c WHERE c.experiment_id = e.experiment_id AND data_sha256 = current_data
    ) AS on_current_data
    FROM experiments e
)
SELECT e.*, count(run_id) OVER (PARTITION BY e.experiment_id) AS candidates,
    run_id, run_no, model_family, f1_macro
FROM narrowed e LEFT JOIN compared c ON c.experiment_id = e.experiment_id
    AND (NOT on_current_data OR data_sha256 = current_data)
    AND abs(try_cast(text_dropout_frac.${decimal_text} AS DOUBLE) - 0.2) <= 0.00000201
    AND NOT isnan(f1_macro)
QUALIFY row_number() OVER (PARTITION BY e.experiment_id
    ORDER BY f1_macro DESC, accuracy.${without_nan} DESC NULLS LAST, started_at DESC, run_id) = 1
