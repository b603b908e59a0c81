WITH products AS (
    SELECT *, [*COLUMNS('^[^e].*_100g$')] AS masses,
        4 * carbohydrates_100g + 4 * proteins_100g + 9 * fat_100g + 2 * coalesce(fiber_100g, 0)
            AS estimate
    FROM (${raw_rows})
)
SELECT count(*) AS total_rows, count(*) - count(DISTINCT [code]) AS duplicate_codes,
    coalesce(sum(len(list_filter(masses, lambda m: m < 0))), 0)::BIGINT AS negative_masses,
    coalesce(sum(len(list_filter(masses, lambda m: m > 100))), 0)::BIGINT AS masses_over_100,
    count(*) FILTER (energy_100g > 900) AS energy_over_900,
    count(*) FILTER (saturated_fat_100g > fat_100g) AS saturated_over_fat,
    count(*) FILTER (coalesce(fat_100g, 0) + coalesce(carbohydrates_100g, 0)
        + coalesce(proteins_100g, 0) + coalesce(salt_100g, 0) > 100) AS macro_sum_over_100,
    count(*) FILTER (energy_100g = 0 AND estimate >= 20) AS zero_energy,
    count(*) FILTER (energy_100g / nullif(estimate, 0) NOT BETWEEN 0.3 AND 3) AS energy_mismatch,
    count(*) FILTER (energy_100g IS NULL AND list_count(masses) = 0) AS no_nutrients,
    count(*) FILTER (brands[1] = '[') AS list_brands,
    count(*) FILTER (coalesce(ingredients_pseudo_text, '').${trimmed} = '') AS blank_text,
    count(*) FILTER (regexp_matches(product_name, '&([a-z]+|#[0-9]+);')) AS entity_names
FROM products
