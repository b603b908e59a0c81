-- The rows of `raw` with their flags, repaired numbers and normalised texts.
WITH flagged AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, '_100g$|_n$')),
        (COLUMNS('^.*(_100g|_n)$')::DOUBLE).${without_nan} AS '\0',
        (coalesce(ingredients_pseudo_text, '').${trimmed} = '')::INT AS text_was_missing
    FROM raw
), bounded AS (
    SELECT COLUMNS(lambda c: c = 'energy_100g' OR NOT regexp_matches(c, '_100g$|_n$')),
        CASE WHEN COLUMNS('^[^e].*_100g$') >= 0 THEN least(COLUMNS('^[^e].*_100g$'), 100) END AS '\0',
        coalesce(COLUMNS('^.*_n$'), if(text_was_missing = 0, 0, NULL)) AS '\0',
        (fiber_100g IS NULL)::INT AS fiber_100g_was_missing,
        (sodium_100g IS NULL)::INT AS sodium_100g_was_missing,
        (list_count([*COLUMNS('_100g$')]) = 0)::INT AS nutrients_all_missing
    FROM flagged
), measured AS (
    SELECT *,
        energy_100g / nullif(4 * carbohydrates_100g + 4 * proteins_100g + 9 * fat_100g
            + 2 * coalesce(fiber_100g, 0), 0) AS energy_ratio,
        coalesce(brands, '').${trimmed}.trim('[]')
            .regexp_replace('(?s)'',[\s\p{Z}]*''.*', '').trim('''"').${decoded}
            .lower().regexp_replace('[\t-\r\x{85}\p{Z}]+', ' ', 'g').trim() AS brand
    FROM bounded
)
SELECT * EXCLUDE (energy_ratio, brand) REPLACE (
    if(energy_100g > 900 OR energy_ratio NOT BETWEEN 0.3 AND 3, NULL, energy_100g) AS energy_100g,
    if(saturated_fat_100g > fat_100g, NULL, saturated_fat_100g) AS saturated_fat_100g,
    if(brand IN ('', 'null', 'none', 'nan', 'n/a'), 'unknown', brand) AS brands,
    coalesce(product_name, '').${decoded}.${trimmed} AS product_name,
    coalesce(categories_tags, '').${trimmed} AS categories_tags,
    coalesce(ingredients_pseudo_text, '').${decoded}
        .lower().regexp_replace('[^a-z0-9]+', ' ', 'g').trim() AS ingredients_pseudo_text
)
FROM measured
