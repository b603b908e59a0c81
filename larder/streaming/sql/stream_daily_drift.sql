WITH live AS (
    WITH raw AS (
        SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS side
        FROM (${parse_product_responses})
        JOIN (SELECT DISTINCT response_id, fetched_at FROM product_responses) USING (response_id)
    )
    FROM (${cleaned_values})
)
SELECT side AS fetch_date, column_name, live_rows, ks_stat, live_null_frac, null_delta,
    coalesce(round(ks_stat, 9) >= 0.15, false) AS drifted
FROM (${drift_by_side})
