WITH lines AS (
    SELECT *, (count(*) FILTER (starts_with(line_text, 'model loaded in '))
        OVER (PARTITION BY instance_id ORDER BY logged_at, line_id))::INT AS process_no
    FROM (SELECT DISTINCT * FROM log_lines)
)
SELECT instance_id, process_no, min(logged_at) AS first_line_at, max(logged_at) AS last_line_at,
    ${counter_columns}
FROM lines LEFT JOIN (${stream_scan_log_ingest}) USING (line_id, logged_at, instance_id)
GROUP BY instance_id, process_no
