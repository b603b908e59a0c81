-- The rows of `cleaned` with their six nutrient bands.
SELECT *,
    CASE WHEN sugars_100g > 22.5 / half THEN 'high' WHEN sugars_100g > 5 / half THEN 'medium'
        WHEN sugars_100g IS NOT NULL THEN 'low' END AS sugars_band,
    CASE WHEN fat_100g > 17.5 / half THEN 'high' WHEN fat_100g > 3 / half THEN 'medium'
        WHEN fat_100g IS NOT NULL THEN 'low' END AS fat_band,
    CASE WHEN saturated_fat_100g > 5 / half THEN 'high'
        WHEN saturated_fat_100g > 1.5 / half THEN 'medium'
        WHEN saturated_fat_100g IS NOT NULL THEN 'low' END AS saturated_fat_band,
    CASE WHEN salt_100g > 1.5 / half THEN 'high' WHEN salt_100g > 0.3 / half THEN 'medium'
        WHEN salt_100g IS NOT NULL THEN 'low' END AS salt_band,
    CASE WHEN fiber_100g < 3 THEN 'low' WHEN fiber_100g < 6 THEN 'moderate'
        WHEN fiber_100g IS NOT NULL THEN 'good' END AS fiber_band,
    CASE WHEN proteins_100g < 5 THEN 'low' WHEN proteins_100g < 10 THEN 'moderate'
        WHEN proteins_100g IS NOT NULL THEN 'good' END AS proteins_band
FROM (
    SELECT *, contains(categories_tags, 'en:beverages') AS is_beverage, if(is_beverage, 2, 1) AS half
    FROM cleaned
)
