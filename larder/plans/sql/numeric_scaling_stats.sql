WITH cleaned AS (SELECT *, row_id AS id FROM (${clean_training_table})),
corrected AS (
    SELECT feature, CASE feature WHEN 'energy_100g' THEN sqrt(if(filled < 0, NULL, filled))
        WHEN 'sugars_100g' THEN ln(1 + filled) ELSE filled END AS cell
    FROM (${imputed_cells})
    UNION ALL
    FROM (SELECT COLUMNS('_missing$') FROM cleaned) UNPIVOT (cell FOR feature IN (COLUMNS(*)))
), filled AS (
    SELECT *, coalesce(median(cell) OVER (PARTITION BY feature), 0) AS fill_value FROM corrected
)
SELECT feature,
    list_position([
        'energy_100g', 'fat_100g', 'saturated_fat_100g', 'carbohydrates_100g', 'sugars_100g',
        'fiber_100g', 'proteins_100g', 'salt_100g', 'additives_n', 'ingredients_n',
        'unknown_ingredients_n', 'fiber_100g_was_missing', 'sodium_100g_was_missing',
        'text_was_missing', 'nutrients_all_missing', 'sugar_fiber_ratio', 'sat_fat_fat_ratio'
    ], feature) AS feature_no,
    fill_value, avg(coalesce(cell, fill_value)) AS mean_value,
    stddev_pop(coalesce(cell, fill_value)) AS std_value, std_value * std_value > 0.0001 AS kept
FROM filled GROUP BY feature, fill_value
