SELECT * REPLACE (round(avg_latency_ms, 2) AS avg_latency_ms)
FROM (SELECT ${counter_columns} FROM (SELECT DISTINCT * FROM scan_events))
