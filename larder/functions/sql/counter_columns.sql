-- The service's counters, as aggregates over scans.
count(status) AS requests,
count(*) FILTER (status <> 200) AS errors,
coalesce(avg(latency_ms), 0) AS avg_latency_ms,
count(*) FILTER (status = 200 AND predicted_nova = 1) AS class_1,
count(*) FILTER (status = 200 AND predicted_nova = 2) AS class_2,
count(*) FILTER (status = 200 AND predicted_nova = 3) AS class_3,
count(*) FILTER (status = 200 AND predicted_nova = 4) AS class_4,
count(predicted_nova) FILTER (status = 200 AND data_sparse) AS sparse_scans
