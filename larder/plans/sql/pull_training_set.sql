SELECT (row_number() OVER (PARTITION BY nova_group ORDER BY page_id, hit_no))::INT AS class_rank,
    * EXCLUDE (page_id, hit_no)
FROM (${flatten_search_hits})
QUALIFY class_rank <= 5000
