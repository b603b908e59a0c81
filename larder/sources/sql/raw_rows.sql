-- The raw training table with NaN as null.
SELECT COLUMNS(lambda c: NOT regexp_matches(c, '_100g$|_n$')),
    (COLUMNS('^.*(_100g|_n)$')).${without_nan} AS '\0'
FROM raw_products
