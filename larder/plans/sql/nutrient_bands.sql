WITH cleaned AS (${live_feature_rows})
SELECT code, is_beverage, energy_100g, fat_100g, saturated_fat_100g, carbohydrates_100g,
    sugars_100g, fiber_100g, proteins_100g, salt_100g, COLUMNS('_band$')
FROM (${banded_rows})
