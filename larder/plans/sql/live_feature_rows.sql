WITH raw AS (${flat_documents})
SELECT code, product_name, brands, categories_tags, ingredients_pseudo_text, COLUMNS('_n$'),
    COLUMNS('_100g$'), fiber_100g_was_missing, sodium_100g_was_missing, text_was_missing,
    nutrients_all_missing, data_sparse
FROM (${cleaned_values})
