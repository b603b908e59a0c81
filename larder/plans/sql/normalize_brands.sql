WITH raw AS (FROM raw_products)
SELECT row_id, brands FROM (${cleaned_values})
