WITH listed AS (
    SELECT 'raw' AS stage, * FROM (SELECT COLUMNS(* EXCLUDE row_id)::VARCHAR FROM (${raw_rows}))
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'clean', * FROM (SELECT COLUMNS(* EXCLUDE row_id)::VARCHAR FROM (${clean_training_table}))
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT stage, coalesce(name, 'TOTAL') AS column_name, count(*) AS cells,
    count(*) FILTER (coalesce(cell, '') = '') AS missing_cells,
    100 * missing_cells / cells AS missing_percent
FROM listed GROUP BY stage, ROLLUP (name)
