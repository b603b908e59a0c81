-- The counts of the JSON product `item`.
try_cast((item ->> 'additives_n').${decimal_text} AS DOUBLE) AS additives_n,
try_cast((item ->> 'ingredients_n').${decimal_text} AS DOUBLE) AS ingredients_n,
try_cast((item ->> 'unknown_ingredients_n').${decimal_text} AS DOUBLE) AS unknown_ingredients_n
