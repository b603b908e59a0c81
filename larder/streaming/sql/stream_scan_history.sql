SELECT session_id, list(barcode ORDER BY recency) AS recent_barcodes,
    max(scanned_at) AS last_scanned_at, first(predicted_nova ORDER BY recency) AS last_nova
FROM (${scan_history}) GROUP BY session_id
