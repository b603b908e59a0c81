SELECT (row_number() OVER ranking)::INT AS combo_rank, categories_tags, count(*) AS products,
    count(*) / sum(count(*)) OVER () AS row_share,
    sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_share,
    count(*) OVER () AS distinct_combos
FROM (${clean_training_table})
WHERE categories_tags <> ''
GROUP BY categories_tags
WINDOW ranking AS (ORDER BY count(*) DESC, categories_tags)
QUALIFY combo_rank <= 50
