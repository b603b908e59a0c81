SELECT prediction_id, input_view, predicted_nova, list_max(p) AS confidence,
    100 * (confidence - list_sort(p)[3]) AS gap_points,
    CASE WHEN input_view = 'stub' THEN 'Low information'
        WHEN confidence < 0.6 OR gap_points < 15 THEN 'Borderline'
        WHEN confidence >= 0.8 THEN 'Confident' ELSE 'Fairly sure' END AS tier
FROM (${checked_vectors}) WHERE fault IS NULL
