-- The product object of each distinct response that found its product.
SELECT response_id, barcode, fetched_at, json_extract(if(json_valid(body), body, NULL), '$.product') AS item
FROM (SELECT DISTINCT * FROM product_responses)
WHERE response_id IN (SELECT response_id FROM (${lookup_outcomes}) WHERE outcome = 'found')
