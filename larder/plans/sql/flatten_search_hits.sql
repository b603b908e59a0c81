SELECT page_id, hit_no, item ->> 'code' AS code, item ->> 'product_name' AS product_name,
    CASE json_type(item, 'brands')
        WHEN 'VARCHAR' THEN item ->> 'brands'
        WHEN 'ARRAY' THEN coalesce(
            '[''' || list_aggregate(item ->> '$.brands[*]', 'string_agg', ''', ''') || ''']', '[]')
    END AS brands,
    coalesce(list_aggregate(item ->> '$.categories_tags[*]', 'string_agg', ','), '') AS categories_tags,
    coalesce((item ->> '$.ingredients_tags[*]').${tag_words}, '') AS ingredients_pseudo_text,
    ${item_counts}, nova_class AS nova_group, ${item_nutrients}
FROM (${hit_objects})
WHERE NOT list_has_any(
    json_keys(item), ['nutrition_grades', 'nutriscore_grade', 'nutriscore_score', 'nutriscore_data'])
