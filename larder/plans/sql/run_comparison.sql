WITH runs AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, 'f1|accuracy|loss')),
        (COLUMNS('^.*(f1|accuracy|loss).*$')).${without_nan} AS '\0'
    FROM experiment_runs
)
SELECT run_id, experiment_id,
    (row_number() OVER (PARTITION BY experiment_id
        ORDER BY f1_macro DESC NULLS LAST, accuracy DESC NULLS LAST, started_at DESC, run_id
    ))::INT AS run_rank,
    run_name, model_family,
    CASE include_text WHEN 'True' THEN true WHEN 'False' THEN false END AS uses_text,
    CASE include_categorical WHEN 'True' THEN true WHEN 'False' THEN false END AS uses_categories,
    try_cast(text_dropout_frac.${decimal_text} AS DOUBLE) AS dropout,
    f1_macro, accuracy, sparse_f1_macro, sparse_f1_class_3, sparse_f1_class_4, log_loss
FROM runs
