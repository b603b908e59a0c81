WITH requests AS (
    SELECT list_id, coalesce(barcode, '').${trimmed} AS asked,
        CASE WHEN asked = '' THEN 'blank'
            WHEN NOT regexp_full_match(asked, '[0-9]{6,14}') THEN 'invalid'
            WHEN asked IN (SELECT code FROM product_docs) THEN 'found' ELSE 'not_found' END AS fate
    FROM barcode_requests
)
SELECT list_id, count(*) AS submitted,
    count(*) FILTER (fate = 'blank') AS blank_rows,
    count(*) FILTER (fate = 'invalid') AS invalid_rows,
    count(*) FILTER (fate = 'not_found') AS not_found_rows,
    count(*) FILTER (fate = 'found') AS found_rows,
    invalid_rows + not_found_rows AS failed_rows,
    count(DISTINCT asked) FILTER (fate = 'found') AS distinct_products
FROM requests GROUP BY list_id
