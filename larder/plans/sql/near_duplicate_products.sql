SELECT row_id, code, nova_group, min(row_id) OVER alike AS group_row_id,
    count(*) OVER alike AS group_size, count(DISTINCT nova_group) OVER alike > 1 AS label_conflict
FROM raw_products
WHERE product_name.${trimmed} <> ''
WINDOW alike AS (PARTITION BY product_name, brands)
QUALIFY group_size > 1
