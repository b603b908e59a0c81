-- For each `run` of `judged` and each class that occurs there: its size, right predictions and F1.
SELECT run, nova, count(*) FILTER (truth = nova) AS actual,
    count(*) FILTER (truth = nova AND predicted_nova = nova) AS hits,
    2 * hits / (actual + count(*) FILTER (predicted_nova = nova)) AS f1
FROM (SELECT *, unnest(list_distinct([truth, predicted_nova])) AS nova FROM judged)
WHERE truth IS NOT NULL
GROUP BY run, nova
