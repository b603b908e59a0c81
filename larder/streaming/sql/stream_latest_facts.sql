WITH raw AS (FROM (${upsert_product_catalog}) WHERE origin <> 'snapshot'),
cleaned AS (${cleaned_values})
SELECT barcode, found_responses, response_id, fetched_at, product_name, data_sparse, COLUMNS('_band$')
FROM (${banded_rows})
JOIN (SELECT barcode, count(*) AS found_responses FROM (${found_objects}) GROUP BY 1) ON barcode = code
