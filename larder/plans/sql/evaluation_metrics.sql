WITH judged AS (
    SELECT *, {'run_id': run_id, 'input_view': input_view} AS run, nova_group AS truth
    FROM (${checked_vectors}) WHERE fault IS NULL
), losses AS (
    SELECT run, avg(-ln(least(greatest(p[truth], 0.5 ** 52), 1 - 0.5 ** 52))) AS log_loss
    FROM judged GROUP BY run
)
SELECT run.run_id, run.input_view, sum(actual)::BIGINT AS scored, sum(hits) / scored AS accuracy,
    avg(f1) AS f1_macro, sum(f1 * actual) / scored AS f1_weighted, log_loss,
    sum(if(nova = 1, f1, 0)) AS f1_class_1, sum(if(nova = 2, f1, 0)) AS f1_class_2,
    sum(if(nova = 3, f1, 0)) AS f1_class_3, sum(if(nova = 4, f1, 0)) AS f1_class_4
FROM (${class_scores}) JOIN losses USING (run)
GROUP BY run.run_id, run.input_view, log_loss
