WITH products AS (
    SELECT *, row_id = min(row_id) OVER (PARTITION BY code) AS kept,
        coalesce(ingredients_pseudo_text, '').${trimmed} = '' AS blank,
        list_count([*COLUMNS('_100g$')]) = 0 AS bare
    FROM (${raw_rows})
)
SELECT nova_group, count(row_id) AS raw_rows, count(*) FILTER (kept) AS kept_rows,
    kept_rows / nullif(sum(kept_rows) OVER (), 0) AS class_share,
    count(*) FILTER (kept AND blank) AS no_text,
    count(*) FILTER (kept AND bare) AS no_nutrients,
    count(*) FILTER (kept AND blank AND bare) AS no_text_no_nutrients,
    count(additives_n) FILTER (kept) AS additives_reported,
    count(*) FILTER (kept AND additives_n IS NULL AND NOT blank) AS additives_lost_zero,
    count(*) FILTER (kept AND additives_n IS NULL AND blank) AS additives_unknown
FROM unnest([1, 2, 3, 4]) classes(nova_group) LEFT JOIN products USING (nova_group)
GROUP BY nova_group
