-- The 20 input cells of each row of `compared`, beside its `side`; a side of null is the reference.
SELECT side, column_name, cell, coalesce(cell, '') = '' AS missing,
    CASE WHEN regexp_matches(column_name, '_100g$|_n$') THEN cell::DOUBLE END AS measure
FROM (
    SELECT side, COLUMNS('_100g$|_n$|_missing$|^product_name$|^brands$|_tags$|_text$')::VARCHAR
    FROM compared
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE side)))
