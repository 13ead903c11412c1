-- uses: price_rows_by_file, keys_by_file, products_by_file
-- The winning observations, with their products, of each price history that a query looks at:
-- 'current', 'prior', 'feed', 'merged' (current and feed), and each delivery under its date.
WITH histories AS (
    SELECT file AS history, * FROM price_rows_by_file
    UNION ALL SELECT 'merged', * FROM price_rows_by_file WHERE file <> 'prior'
    UNION ALL SELECT delivered_on::VARCHAR, * FROM price_rows_by_file WHERE file = 'feed'
), winners AS (
    SELECT DISTINCT ON (history, product_daily_id, observed_at) * EXCLUDE (file, raw)
    FROM histories
    WHERE observed_at IS NOT NULL
    ORDER BY current_price, old_price, price_format, current_price_raw, old_price_raw,
        price_per_unit_raw, status_note
)
SELECT w.*, coalesce(p.product_key, '-1') AS product_key, coalesce(p.vendor, 'unknown') AS vendor,
    p.upc_normalized, strftime(observed_at, '%Y%m%d')::INTEGER AS date_key,
    observed_at::DATE AS price_date, date_trunc('month', observed_at)::DATE AS price_month,
    price_format = 'plain_price' AND current_price > 0 AS is_valid_price,
    coalesce(is_valid_price AND current_price < 1000 AND p.vendor <> 'unknown', false) AS is_usable
FROM winners w
LEFT JOIN keys_by_file k
    ON k.product_daily_id = w.product_daily_id
    AND k.file = if(history = 'prior', 'prior', 'current')
LEFT JOIN products_by_file p ON p.product_key = k.product_key AND p.file = k.file
