WITH cleaned AS (SELECT *, code AS id FROM (${live_feature_rows})),
cells AS MATERIALIZED (${imputed_cells})
SELECT * FROM (SELECT id AS code, feature, filled FROM cells) PIVOT (max(filled) FOR feature IN (
    energy_100g, fat_100g, saturated_fat_100g, carbohydrates_100g, sugars_100g, fiber_100g,
    proteins_100g, salt_100g, additives_n, ingredients_n, unknown_ingredients_n,
    sugar_fiber_ratio, sat_fat_fat_ratio))
JOIN (
    SELECT id AS code, sum(by_category)::INT AS from_category, sum(by_overall)::INT AS from_overall
    FROM cells GROUP BY id
) USING (code)
