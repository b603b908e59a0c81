-- Each `side` of `live` against the clean table, with both distributions read at every value.
WITH compared AS (FROM live UNION ALL BY NAME FROM (${clean_training_table})),
cells AS MATERIALIZED (${input_cells}),
counts AS (SELECT side, column_name, measure, count(*) AS n FROM cells WHERE measure NOTNULL GROUP BY ALL),
steps AS (
    SELECT side, column_name, measure, n AS live_n, 0 AS ref_n FROM counts WHERE side NOTNULL
    UNION ALL
    SELECT sides.side, column_name, measure, 0, n
    FROM counts JOIN (SELECT DISTINCT side, column_name FROM counts) sides USING (column_name)
    WHERE counts.side IS NULL AND sides.side NOTNULL
), gaps AS (
    SELECT side, column_name,
        abs(sum(live_n) OVER upto / nullif(sum(live_n) OVER whole, 0)
            - sum(ref_n) OVER upto / nullif(sum(ref_n) OVER whole, 0)) AS gap
    FROM steps
    WINDOW whole AS (PARTITION BY side, column_name),
        upto AS (PARTITION BY side, column_name ORDER BY measure)
), shares AS (SELECT side, column_name, count(*) AS n, avg(missing::INT) AS share FROM cells GROUP BY ALL)
SELECT l.side, column_name, l.n AS live_rows, round(l.n * (1 - l.share))::BIGINT AS live_values,
    (SELECT max(gap) FROM gaps g WHERE g.side = l.side AND g.column_name = l.column_name) AS ks_stat,
    r.share AS ref_null_frac, l.share AS live_null_frac, l.share - r.share AS null_delta,
    r.n * (1 - r.share) AS ref_values
FROM shares l JOIN shares r USING (column_name)
WHERE l.side NOTNULL AND r.side IS NULL
