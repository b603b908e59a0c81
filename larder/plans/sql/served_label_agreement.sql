WITH judged AS (
    SELECT barcode, predicted_nova, nova_group AS truth,
        {'scan_date': make_timestamp(epoch_us(scanned_at))::DATE,
            'data_sparse': coalesce(data_sparse, false)} AS run
    FROM (SELECT DISTINCT * FROM scan_events)
    LEFT JOIN product_docs ON barcode = code AND nova_group BETWEEN 1 AND 4
    WHERE status = 200 AND predicted_nova BETWEEN 1 AND 4
), scores AS (
    SELECT run, sum(hits) / sum(actual) AS accuracy, avg(f1) AS f1_macro
    FROM (${class_scores}) GROUP BY run
)
SELECT run.scan_date, run.data_sparse, count(*) AS scans, count(truth) AS labelled_scans,
    count(DISTINCT barcode) FILTER (truth NOTNULL) AS labelled_products, accuracy, f1_macro
FROM judged LEFT JOIN scores USING (run)
GROUP BY ALL
