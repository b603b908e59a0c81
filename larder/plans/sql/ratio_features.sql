WITH cleaned AS (${clean_training_table})
SELECT row_id, text_all, category, sugar_fiber_ratio, sat_fat_fat_ratio FROM (${row_features})
