WITH lines AS (
    SELECT DISTINCT *, if(json_valid(line_text), line_text, NULL) AS line,
        try_cast(json_extract(line, '$.latency_ms')::VARCHAR AS DOUBLE) AS latency_ms,
        try_cast(json_extract(line, '$.status')::VARCHAR AS DOUBLE) AS answered,
        try_cast(json_extract(line, '$.predicted_nova')::VARCHAR AS DOUBLE) AS nova
    FROM log_lines
)
SELECT line_id, logged_at, instance_id, line ->> 'barcode' AS barcode, latency_ms,
    answered::INT AS status, if(nova = floor(nova), nova, NULL)::INT AS predicted_nova,
    if(json_type(line, 'data_sparse') = 'BOOLEAN', (line ->> 'data_sparse') = 'true', NULL)
        AS data_sparse
FROM lines
WHERE (line ->> 'event') = 'predict' AND json_type(line, 'barcode') = 'VARCHAR'
    AND latency_ms IS NOT NULL AND answered = floor(answered)
