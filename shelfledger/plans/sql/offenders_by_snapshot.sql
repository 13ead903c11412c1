-- uses: facts_by_history, listings_by_file, products_by_file
-- Only four checks depend on the data. The other fourteen hold for any correct build.
SELECT history AS snapshot, 'stg_prices' AS model, 'product_daily_id' AS column_name,
    'not_null' AS check_name, NULL::VARCHAR AS bad_value, count(*) AS row_count
FROM facts_by_history
WHERE product_daily_id IS NULL
GROUP BY history
UNION ALL
SELECT history, 'fct_prices', 'date_key', 'relationships', date_key::VARCHAR, count(*)
FROM facts_by_history
WHERE date_key < 20240201
GROUP BY history, date_key
UNION ALL
SELECT file, 'dim_products', 'key_tier', 'accepted_values', key_tier, count(*)
FROM products_by_file
WHERE key_tier NOT IN ('upc', 'sku', 'hash', 'unknown')
GROUP BY file, key_tier
UNION ALL
SELECT file, 'stg_products', 'vendor', 'known_vendors', vendor, count(*)
FROM listings_by_file
ANTI JOIN known_retailers USING (vendor)
WHERE vendor <> 'unknown'
GROUP BY file, vendor
