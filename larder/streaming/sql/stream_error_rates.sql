SELECT to_timestamp(quarter * 900) AS window_start, to_timestamp((quarter + 4) * 900) AS window_end,
    count(*) AS requests, count(*) FILTER (status = 404) AS not_found,
    count(*) FILTER (status = 503) AS unavailable,
    count(*) FILTER (status NOT IN (200, 404, 503)) AS other_errors,
    unavailable / requests AS unavailable_share
FROM (
    SELECT status, floor(epoch(scanned_at) / 900) - unnest([0, 1, 2, 3]) AS quarter
    FROM (SELECT DISTINCT * FROM scan_events)
) GROUP BY quarter
