WITH live AS (
    SELECT products.*, 1 AS side
    FROM (SELECT DISTINCT event_id, barcode FROM scan_events WHERE status = 200)
    JOIN (${live_feature_rows}) products ON barcode = code
)
SELECT column_name, live_values, ks_stat, null_delta,
    coalesce(round(ks_stat, 9) >= 0.15, false) AS drifted
FROM (${drift_by_side})
WHERE regexp_matches(column_name, '_100g$|_n$')
