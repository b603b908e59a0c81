WITH raw AS (FROM raw_products WHERE row_id IN (SELECT min(row_id) FROM raw_products GROUP BY code))
SELECT row_id, code, product_name, brands, categories_tags, ingredients_pseudo_text, COLUMNS('_n$'),
    nova_group, COLUMNS('_100g$'), fiber_100g_was_missing, sodium_100g_was_missing,
    text_was_missing, nutrients_all_missing
FROM (${cleaned_values})
