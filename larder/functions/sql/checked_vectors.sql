-- Both probability vectors of each prediction, with their fault and their class.
SELECT *,
    CASE WHEN p IS NULL THEN 'missing'
        WHEN len(p) <> 4 THEN 'wrong_length'
        WHEN len(list_filter(p, lambda x: x IS NULL OR isnan(x))) > 0 THEN 'not_a_number'
        WHEN list_min(p) < 0 OR list_max(p) > 1 THEN 'out_of_range'
        WHEN abs(list_sum(p) - 1) > 0.001 THEN 'bad_sum' END AS fault,
    list_position(p, list_max(p)) AS predicted_nova
FROM (
    SELECT prediction_id, run_id, nova_group, unnest(['full', 'stub']) AS input_view,
        unnest([probabilities, stub_probabilities]) AS p
    FROM run_predictions
)
