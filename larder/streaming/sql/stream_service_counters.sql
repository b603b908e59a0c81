SELECT to_timestamp(floor(epoch(scanned_at) / 60) * 60) AS window_start, ${counter_columns}
FROM (SELECT DISTINCT * FROM scan_events)
GROUP BY window_start
