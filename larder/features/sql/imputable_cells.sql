-- The 13 imputed features of each row of `cleaned`, one per row.
SELECT id, category, feature, cell
FROM (SELECT id, category, COLUMNS('_100g$|_n$|_ratio$') FROM (${row_features}))
UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (id, category))))
WHERE feature <> 'sodium_100g'
