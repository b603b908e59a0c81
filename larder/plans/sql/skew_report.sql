WITH cleaned AS (${clean_training_table}),
cells(column_name, correction, given, corrected) AS (
    SELECT 'energy_100g', 'sqrt', energy_100g, sqrt(if(energy_100g < 0, NULL, energy_100g)) FROM cleaned
    UNION ALL SELECT 'sugars_100g', 'log1p', sugars_100g, ln(1 + sugars_100g) FROM cleaned
)
SELECT column_name, correction, count(given) AS values_before, count(corrected) AS values_after,
    skewness(given) AS skew_before, skewness(corrected) AS skew_after
FROM cells GROUP BY ALL
