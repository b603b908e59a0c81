SELECT prediction_id, input_view, run_id, fault
FROM (${checked_vectors})
WHERE fault IS NOT NULL AND NOT (fault = 'missing' AND input_view = 'stub')
