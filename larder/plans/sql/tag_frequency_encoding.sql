WITH training AS MATERIALIZED (${ratio_features}),
known AS (
    SELECT tag, count(*) / (SELECT count(*) FROM training) AS share
    FROM (SELECT unnest(string_split(category, ',')) AS tag FROM training)
    WHERE tag <> '' GROUP BY tag
), cleaned AS (${live_feature_rows})
SELECT code, (count(*) FILTER (tag <> ''))::INT AS tag_count, count(share)::INT AS known_tags,
    coalesce(avg(share), (SELECT avg(share) FROM known), 0) AS tag_freq
FROM (SELECT code, unnest(string_split(category, ',')) AS tag FROM (${row_features}))
LEFT JOIN known USING (tag)
GROUP BY code
