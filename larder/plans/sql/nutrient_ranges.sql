SELECT column_name, count(amount) AS reported, min(amount) AS min_value, max(amount) AS max_value,
    upper_limit, count(*) FILTER (amount < 0) AS negatives,
    count(*) FILTER (amount > upper_limit) AS over_limit
FROM (
    SELECT *, if(column_name = 'energy_100g', 900, 100)::DOUBLE AS upper_limit
    FROM (${raw_rows}) UNPIVOT INCLUDE NULLS (amount FOR column_name IN (COLUMNS('_100g$')))
) GROUP BY ALL
