-- The rows of `cleaned` with the features that need no fitting.
SELECT *, (product_name || ' ' || ingredients_pseudo_text).${trimmed} AS text_all,
    if(categories_tags = '', 'unknown', categories_tags) AS category,
    if(fiber_100g IS NULL, NULL, sugars_100g / greatest(fiber_100g, 0.5)) AS sugar_fiber_ratio,
    if(fat_100g = 0, 0, saturated_fat_100g / fat_100g) AS sat_fat_fat_ratio
FROM cleaned
