-- uses: price_rows_by_file, keys_by_file, dim_products
SELECT coalesce(vendor, 'unknown') AS vendor, observed_at::DATE AS price_date,
    count(*) AS received_rows, count(DISTINCT (r.product_daily_id, observed_at)) AS observations,
    min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM price_rows_by_file r
LEFT JOIN keys_by_file k ON k.file = 'current' AND k.product_daily_id = r.product_daily_id
LEFT JOIN dim_products USING (product_key)
WHERE r.file = 'feed' AND delivered_on - observed_at::DATE <= 3
GROUP BY 1, 2
