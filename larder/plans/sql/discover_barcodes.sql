SELECT (row_number() OVER (ORDER BY page_id, hit_no))::INT AS pick_no,
    item ->> 'code' AS barcode, page_id, hit_no
FROM (${hit_objects})
WHERE json_type(item, 'code') = 'VARCHAR' AND barcode <> ''
QUALIFY pick_no <= 100
