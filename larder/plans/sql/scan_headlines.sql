WITH scans AS (
    SELECT *, CASE WHEN data_sparse THEN 'Not enough information to classify processing'
            ELSE ['Minimally processed', 'Minimally processed', 'Processed', 'Ultra-processed']
                [predicted_nova] END AS p,
        list_filter([if(sugars_band = 'high', 'sugar', ''), if(fat_band = 'high', 'fat', ''),
            if(saturated_fat_band = 'high', 'saturated fat', ''), if(salt_band = 'high', 'salt', '')
        ], lambda noun: noun <> '') AS highs,
        if(len(highs) > 1, array_to_string(highs[:-2], ', ') || ' and ', '') || highs[-1] AS r
    FROM (SELECT DISTINCT * FROM scan_events) JOIN (${nutrient_bands}) ON barcode = code
    WHERE status = 200 AND predicted_nova BETWEEN 1 AND 4
)
SELECT event_id, barcode, p || CASE
    WHEN coalesce(sugars_band, fat_band, saturated_fat_band, salt_band) IS NULL
        THEN ' — nutrition data unavailable'
    WHEN data_sparse THEN coalesce(' — high in ' || r, ' — nutritionally decent')
    WHEN predicted_nova <= 2 THEN coalesce(', but high in ' || r, ' and nutritionally solid')
    ELSE coalesce(' and high in ' || r, ', but nutritionally decent') END AS headline
FROM scans
