WITH cells AS MATERIALIZED (
    SELECT row_id, name, amount
    FROM (${clean_training_table}) UNPIVOT INCLUDE NULLS (amount FOR name IN (COLUMNS('_100g$')))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.amount + b.amount) AS pair_rows,
    corr(a.amount, b.amount).${without_nan} AS correlation,
    coalesce(abs(correlation) >= 0.9, false) AS redundant
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.name < b.name
GROUP BY 1, 2
