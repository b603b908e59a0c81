WITH kept AS (FROM (${raw_rows}) QUALIFY row_id = min(row_id) OVER (PARTITION BY code)),
masses AS (
    FROM (SELECT COLUMNS('^[^e].*_100g$') FROM kept)
    UNPIVOT INCLUDE NULLS (mass FOR column_name IN (COLUMNS(*)))
), counts AS (
    FROM (SELECT ingredients_pseudo_text.${trimmed} <> '' AS has_text, COLUMNS('_n$') FROM kept)
    UNPIVOT INCLUDE NULLS (given FOR column_name IN (COLUMNS('_n$')))
), bounded AS (
    SELECT energy_100g AS energy,
        CASE WHEN COLUMNS('^[^e].*_100g$') >= 0 THEN least(COLUMNS('^[^e].*_100g$'), 100) END AS '\0'
    FROM kept
), energies AS (
    SELECT 4 * carbohydrates_100g + 4 * proteins_100g + 9 * fat_100g + 2 * coalesce(fiber_100g, 0)
            AS estimate,
        CASE WHEN energy > 900 THEN 'energy_over_900'
            WHEN energy = 0 AND estimate >= 20 THEN 'zero_energy'
            WHEN energy / nullif(estimate, 0) NOT BETWEEN 0.3 AND 3 THEN 'energy_mismatch' END AS rule
    FROM bounded
)
SELECT 'duplicate_code' AS rule_name, 'code' AS column_name,
    (SELECT count(*) FROM raw_products) - count(*) AS changed FROM kept
UNION ALL SELECT 'negative_mass', column_name, count(*) FILTER (mass < 0) FROM masses GROUP BY 2
UNION ALL SELECT 'mass_over_100', column_name, count(*) FILTER (mass > 100) FROM masses GROUP BY 2
UNION ALL SELECT 'saturated_over_fat', 'saturated_fat_100g',
    count(*) FILTER (saturated_fat_100g > fat_100g) FROM bounded
UNION ALL SELECT name, 'energy_100g', (SELECT count(*) FROM energies WHERE rule = name)
    FROM unnest(['energy_over_900', 'zero_energy', 'energy_mismatch']) rules(name)
UNION ALL SELECT 'count_zero_fill', column_name, count(*) FILTER (given IS NULL AND has_text)
    FROM counts GROUP BY 2
