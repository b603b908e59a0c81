WITH kept AS (
    SELECT run_id, experiment_id, data_sha256,
        try_cast(text_dropout_frac.${decimal_text} AS DOUBLE) AS dropout, f1_macro, sparse_f1_macro
    FROM experiment_runs
    WHERE run_role = 'text-dropout-sweep' AND isfinite(dropout + f1_macro + sparse_f1_macro)
    QUALIFY row_number() OVER (
        PARTITION BY experiment_id, data_sha256, dropout ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT *, max(f1_macro) FILTER (dropout = 0) OVER sweep - f1_macro AS full_cost,
    sparse_f1_macro - max(sparse_f1_macro) FILTER (dropout = 0) OVER sweep AS sparse_gain,
    EXISTS (
        FROM kept o
        WHERE o.experiment_id = k.experiment_id AND o.data_sha256 IS NOT DISTINCT FROM k.data_sha256
            AND o.f1_macro >= k.f1_macro AND o.sparse_f1_macro >= k.sparse_f1_macro
            AND (o.f1_macro > k.f1_macro OR o.sparse_f1_macro > k.sparse_f1_macro)
    ) AS dominated
FROM kept k
WINDOW sweep AS (PARTITION BY experiment_id, data_sha256)
