WITH split AS (
    SELECT record_id,
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            .list_transform(lambda x: if(x[1] = '"', replace(x[2:-2], '""', '"'), x))
            .list_transform(lambda x:
                if(x IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN'), NULL, x)) AS f,
        list_transform(f, lambda x: try_cast((x).${decimal_text} AS DOUBLE)) AS n
    FROM csv_records
    WHERE record_text <> 'code,product_name,brands,categories_tags,ingredients_pseudo_text,'
        || 'additives_n,ingredients_n,unknown_ingredients_n,nova_group,energy_100g,fat_100g,'
        || 'saturated_fat_100g,carbohydrates_100g,sugars_100g,fiber_100g,proteins_100g,'
        || 'salt_100g,sodium_100g'
), judged AS (
    SELECT *, CASE WHEN len(f) <> 18 THEN 'field_count'
        WHEN coalesce(f[9], '') NOT IN ('1', '2', '3', '4') THEN 'bad_label'
        WHEN list_count(f[6:]) <> list_count(n[6:]) THEN 'bad_number' END AS reject_reason
    FROM split
)
SELECT record_id, reject_reason, f[1] AS code, f[2] AS product_name, f[3] AS brands,
    f[4] AS categories_tags, f[5] AS ingredients_pseudo_text, n[6] AS additives_n,
    n[7] AS ingredients_n, n[8] AS unknown_ingredients_n, n[9]::INT AS nova_group,
    n[10] AS energy_100g, n[11] AS fat_100g, n[12] AS saturated_fat_100g,
    n[13] AS carbohydrates_100g, n[14] AS sugars_100g, n[15] AS fiber_100g,
    n[16] AS proteins_100g, n[17] AS salt_100g, n[18] AS sodium_100g
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT record_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
