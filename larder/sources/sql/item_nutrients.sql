-- The nutrients of the JSON product `item`.
try_cast((item ->> '/nutriments/energy-kcal_100g').${decimal_text} AS DOUBLE) AS energy_100g,
try_cast((item ->> '/nutriments/fat_100g').${decimal_text} AS DOUBLE) AS fat_100g,
try_cast((item ->> '/nutriments/saturated-fat_100g').${decimal_text} AS DOUBLE) AS saturated_fat_100g,
try_cast((item ->> '/nutriments/carbohydrates_100g').${decimal_text} AS DOUBLE) AS carbohydrates_100g,
try_cast((item ->> '/nutriments/sugars_100g').${decimal_text} AS DOUBLE) AS sugars_100g,
try_cast((item ->> '/nutriments/fiber_100g').${decimal_text} AS DOUBLE) AS fiber_100g,
try_cast((item ->> '/nutriments/proteins_100g').${decimal_text} AS DOUBLE) AS proteins_100g,
try_cast((item ->> '/nutriments/salt_100g').${decimal_text} AS DOUBLE) AS salt_100g,
try_cast((item ->> '/nutriments/sodium_100g').${decimal_text} AS DOUBLE) AS sodium_100g
