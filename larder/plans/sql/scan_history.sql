WITH latest AS (
    FROM scan_events WHERE status = 200 AND session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_id, barcode ORDER BY scanned_at DESC, event_id DESC) = 1
)
SELECT session_id,
    (row_number() OVER (PARTITION BY session_id ORDER BY scanned_at DESC, event_id DESC))::INT
        AS recency,
    barcode, coalesce(nullif(product_name.${decoded}.${trimmed}, ''), barcode) AS display_name,
    predicted_nova, scanned_at
FROM latest LEFT JOIN product_docs ON barcode = code
QUALIFY recency <= 10
