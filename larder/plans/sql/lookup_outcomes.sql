WITH answers AS (
    SELECT DISTINCT *, if(json_valid(body), body, NULL) AS answer,
        try_cast(json_extract(answer, '$.status')::VARCHAR AS DOUBLE) AS status
    FROM product_responses
), reasons AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status = 404 THEN 'http_404'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN status = 0 THEN 'status_0'
        WHEN status = 1 AND json_type(answer, '$.product') = 'OBJECT' THEN 'ok'
        ELSE 'bad_shape' END AS reason
    FROM answers
)
SELECT response_id, barcode,
    CASE WHEN reason = 'ok' THEN 'found' WHEN reason IN ('http_404', 'status_0') THEN 'not_found'
        ELSE 'unavailable' END AS outcome,
    reason, CASE outcome WHEN 'found' THEN 200 WHEN 'not_found' THEN 404 ELSE 503 END AS service_status
FROM reasons
