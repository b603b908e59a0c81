WITH sound AS (
    SELECT *, predicted_nova = nova_group AS hit FROM (${checked_vectors}) WHERE fault IS NULL
)
SELECT run_id, nova_group, count(*) AS pairs,
    count(*) FILTER (f.hit) AS right_full, count(*) FILTER (s.hit) AS right_stub,
    count(*) FILTER (f.hit AND NOT s.hit) AS flipped_to_wrong,
    count(*) FILTER (s.hit AND NOT f.hit) AS flipped_to_right,
    count(*) FILTER (NOT s.hit AND list_max(s.p) >= 0.9) AS confident_wrong,
    flipped_to_wrong / pairs AS flip_share
FROM sound f JOIN sound s USING (prediction_id, run_id, nova_group)
WHERE f.input_view = 'full' AND s.input_view = 'stub'
GROUP BY run_id, nova_group
