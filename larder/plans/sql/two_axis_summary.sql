WITH cleaned AS (${clean_training_table}),
tagged AS (
    SELECT *, [sugars_band, fat_band, saturated_fat_band, salt_band] AS lights,
        list_distinct(list_filter(string_split(categories_tags, ','), lambda t: t <> '')) AS tags
    FROM (${banded_rows})
)
SELECT category_tag, nova_group, count(*) AS products,
    count(*) FILTER (list_count(lights) = 0) AS no_bands,
    count(*) FILTER (list_contains(lights, 'high')) AS some_high,
    products - no_bands - some_high AS none_high,
    count(*) FILTER (sugars_band = 'high') AS high_sugars,
    count(*) FILTER (fat_band = 'high') AS high_fat,
    count(*) FILTER (saturated_fat_band = 'high') AS high_saturated_fat,
    count(*) FILTER (salt_band = 'high') AS high_salt
FROM (SELECT *, unnest(if(len(tags) = 0, ['unknown'], tags)) AS category_tag FROM tagged)
GROUP BY category_tag, nova_group
