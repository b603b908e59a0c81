WITH latest AS (
    SELECT * FROM (${parse_product_responses})
    JOIN (SELECT DISTINCT response_id, fetched_at FROM product_responses) USING (response_id)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * EXCLUDE (response_id, fetched_at),
    if(code IN (SELECT code FROM product_docs), 'updated', 'inserted') AS origin, response_id, fetched_at
FROM latest
UNION ALL BY NAME
SELECT *, 'snapshot' AS origin FROM (${flat_documents}) ANTI JOIN latest USING (code)
