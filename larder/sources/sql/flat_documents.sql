-- Catalog documents as raw serving rows.
SELECT *, ingredients_pseudo_text.${trimmed} = '' AND categories_tags.${trimmed} = ''
    AND (additives_n IS NULL OR ingredients_n IS NULL) AS data_sparse
FROM (
    SELECT code, coalesce(product_name, '') AS product_name,
        if(contains(brands, ','), split_part(brands, ',', 1).${trimmed}, brands) AS brands,
        coalesce(list_aggregate(categories_tags, 'string_agg', ','), '') AS categories_tags,
        coalesce(ingredients_tags.${tag_words}, ingredients_text, '') AS ingredients_pseudo_text,
        COLUMNS('_n$')::DOUBLE,
        energy_kcal_100g.${without_nan} AS energy_100g,
        (COLUMNS('^[^e].*_100g$')).${without_nan} AS '\0'
    FROM (SELECT *, nutriments.* FROM product_docs)
)
