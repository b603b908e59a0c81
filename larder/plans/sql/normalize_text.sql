WITH raw AS (FROM raw_products)
SELECT row_id, product_name, categories_tags, ingredients_pseudo_text FROM (${cleaned_values})
