-- uses: price_rows_by_file
SELECT product_daily_id, observed_at, current_price_raw, old_price_raw, price_per_unit_raw,
    status_note, price_format, current_price, old_price, is_on_sale
FROM price_rows_by_file
WHERE file = 'current'
