-- The imputable cells of `cleaned`, filled from the training medians.
WITH medians AS MATERIALIZED (${category_medians})
SELECT id, c.feature, coalesce(cell, own.median_value, overall.median_value) AS filled,
    cell IS NULL AND own.median_value IS NOT NULL AS by_category,
    cell IS NULL AND own.median_value IS NULL AND overall.median_value IS NOT NULL AS by_overall
FROM (${imputable_cells}) c
LEFT JOIN medians own ON NOT own.is_overall AND own.category = c.category AND own.feature = c.feature
LEFT JOIN medians overall ON overall.is_overall AND overall.feature = c.feature
