-- uses: price_rows_by_file, keys_by_file, dim_products
SELECT date_trunc('week', delivered_on)::DATE AS week_start, coalesce(vendor, 'unknown') AS vendor,
    count(*) AS received_rows, count(*) - count(observed_at) AS bad_time,
    count(*) FILTER (price_format <> 'plain_price') AS not_plain,
    count(*) FILTER (is_on_sale) AS on_sale, max(delivered_on) AS last_delivery
FROM price_rows_by_file r
LEFT JOIN keys_by_file k ON k.product_daily_id = r.product_daily_id AND k.file = 'current'
LEFT JOIN dim_products USING (product_key)
WHERE r.file = 'feed'
GROUP BY 1, 2
