WITH compared AS (
    SELECT *, {'code': code, 'is_live': false} AS side FROM (${clean_training_table})
    UNION ALL BY NAME
    SELECT *, {'code': code, 'is_live': true} AS side FROM (${live_feature_rows})
), cells AS MATERIALIZED (${input_cells})
SELECT column_name, count(*) AS pairs,
    count(*) FILTER (t.missing AND l.missing) AS both_missing,
    count(*) FILTER (t.missing AND NOT l.missing) AS train_only_missing,
    count(*) FILTER (l.missing AND NOT t.missing) AS live_only_missing,
    count(*) FILTER (NOT t.missing AND coalesce(t.measure = l.measure, t.cell = l.cell)) AS same_value,
    pairs - both_missing - train_only_missing - live_only_missing - same_value AS different_value
FROM cells t JOIN cells l USING (column_name)
WHERE t.side.code = l.side.code AND l.side.is_live AND NOT t.side.is_live
GROUP BY column_name
