WITH objects AS (
    SELECT 'search_pages' AS source_name, item FROM (${hit_objects})
    UNION ALL SELECT 'product_responses', item FROM (${found_objects})
), records AS (
    SELECT source_name, list_concat(json_keys(item),
        list_transform(json_keys(item, '$.nutriments'), lambda k: 'nutriments.' || k)) AS names
    FROM objects
    UNION ALL
    SELECT 'product_docs', [if(nova_group NOTNULL, 'nova_group', ''),
        if(nutriscore_grade NOTNULL, 'nutriscore_grade', ''),
        if(nutriscore_score NOTNULL, 'nutriscore_score', '')]
    FROM product_docs
), sized AS (SELECT *, count(*) OVER (PARTITION BY source_name) AS total_records FROM records)
SELECT source_name, field_name, count(*) AS carrying_records, total_records
FROM (SELECT *, unnest(names) AS field_name FROM sized)
WHERE regexp_matches(
    field_name, '^(nutriments\.)?(nutrition_grades$|nutrition_grade_fr$|nutriscore|nova[-_]group)')
GROUP BY ALL
