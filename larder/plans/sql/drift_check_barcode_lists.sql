WITH live AS (
    SELECT products.*, list_id AS side
    FROM barcode_requests JOIN (${live_feature_rows}) products
        ON regexp_replace(barcode, '\.0$', '') = code
)
SELECT list_id, requested, coalesce(max(live_rows), 0) AS live_rows,
    count(ks_stat)::INT AS tested_columns,
    (count(*) FILTER (round(ks_stat, 9) >= 0.15))::INT AS drifted_columns,
    first(column_name ORDER BY round(ks_stat, 9) DESC, column_name) FILTER (ks_stat NOTNULL)
        AS worst_column,
    max(ks_stat) AS worst_ks,
    first(column_name ORDER BY round(abs(null_delta), 9) DESC, column_name) AS null_shift_column,
    first(null_delta ORDER BY round(abs(null_delta), 9) DESC, column_name) AS null_shift,
    CASE WHEN drifted_columns > 0 THEN 'DRIFT' WHEN tested_columns > 0 THEN 'ok' END AS verdict
FROM (SELECT list_id, count(*) AS requested FROM barcode_requests GROUP BY list_id)
LEFT JOIN (${drift_by_side}) ON side = list_id
GROUP BY list_id, requested
