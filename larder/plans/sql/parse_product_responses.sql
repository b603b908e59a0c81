SELECT *, ingredients_pseudo_text.${trimmed} = '' AND categories_tags.${trimmed} = ''
    AND (additives_n IS NULL OR ingredients_n IS NULL) AS data_sparse
FROM (
    SELECT response_id, barcode AS code, coalesce(item ->> 'product_name', '') AS product_name,
        if(contains(item ->> 'brands', ','), split_part(item ->> 'brands', ',', 1).${trimmed},
            item ->> 'brands') AS brands,
        coalesce(list_aggregate(item ->> '$.categories_tags[*]', 'string_agg', ','), '')
            AS categories_tags,
        coalesce((item ->> '$.ingredients_tags[*]').${tag_words}, item ->> 'ingredients_text', '')
            AS ingredients_pseudo_text,
        ${item_counts}, ${item_nutrients}
    FROM (${found_objects})
)
