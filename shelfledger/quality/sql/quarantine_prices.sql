-- uses: price_rows_by_file
SELECT product_daily_id, observed_at, current_price_raw, old_price_raw, price_per_unit_raw,
    status_note, if(observed_at IS NULL, 'bad_time', 'duplicate') AS reason,
    if(observed_at IS NULL, raw.nowtime, NULL) AS bad_nowtime,
    if(observed_at IS NULL, NULL, first(current_price) OVER ranked) AS kept_price
FROM price_rows_by_file
WHERE file = 'current'
WINDOW ranked AS (
    PARTITION BY product_daily_id, observed_at
    ORDER BY current_price, old_price, price_format, current_price_raw, old_price_raw,
        price_per_unit_raw, status_note
)
QUALIFY observed_at IS NULL OR row_number() OVER ranked > 1
