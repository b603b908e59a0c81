WITH known AS (
    SELECT brands, count(*) / sum(count(*)) OVER () AS share
    FROM (${clean_training_table}) GROUP BY brands
)
SELECT code, brands, share IS NOT NULL AS seen,
    coalesce(share, (SELECT avg(share) FROM known), 0) AS brand_freq
FROM (${live_feature_rows}) LEFT JOIN known USING (brands)
