WITH cleaned AS (SELECT *, row_id AS id FROM (${clean_training_table}))
SELECT grouping(c.category) = 1 AS is_overall, coalesce(c.category, '') AS category, feature,
    count(cell) AS observed, median(cell) AS median_value
FROM (${imputable_cells}) c
WHERE cell IS NOT NULL
GROUP BY feature, ROLLUP (c.category)
