SELECT grouping(brand) = 1 AS is_total, coalesce(brand, '') AS brands, count(*) AS products,
    count(*) FILTER (text_was_missing = 1) AS no_ingredients,
    count(*) FILTER (categories_tags = '') AS no_categories,
    count(*) FILTER (text_was_missing = 1 OR categories_tags = '') AS thin_products,
    count(*) FILTER (data_sparse) AS stub_products,
    count(*) FILTER (nutrients_all_missing = 1) AS no_nutrients,
    thin_products / nullif(products, 0) AS thin_share
FROM (SELECT * RENAME (brands AS brand) FROM (${live_feature_rows}))
GROUP BY ROLLUP (brand)
