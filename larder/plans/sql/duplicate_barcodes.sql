SELECT min(row_id) AS kept_row_id, code, arg_min(nova_group, row_id) AS kept_label,
    count(*) - 1 AS dropped_rows, list_sort(list(DISTINCT nova_group)) AS label_values,
    count(DISTINCT nova_group) > 1 AS label_conflict
FROM raw_products GROUP BY code HAVING count(*) > 1
