WITH live AS (SELECT *, 1 AS side FROM (${live_feature_rows})),
scaled AS (
    SELECT *, ks_stat * sqrt(ref_values * live_values / (ref_values + live_values)) AS z
    FROM (${drift_by_side})
)
SELECT column_name, ks_stat,
    if(z < 0.1, 1, 2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 200)]))
        AS p_value,
    ref_null_frac, live_null_frac, null_delta, coalesce(round(ks_stat, 9) >= 0.15, false) AS drifted,
    (row_number() OVER (
        ORDER BY ks_stat IS NULL, round(coalesce(ks_stat, abs(null_delta)), 9) DESC, column_name
    ))::INT AS worst_rank
FROM scaled
