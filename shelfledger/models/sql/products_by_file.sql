-- uses: listings_by_file
SELECT DISTINCT ON (file, product_key)
    file, product_key, stable_product_id, vendor, product_name, units, sku, upc, upc_normalized,
    string_split(stable_product_id, '|')[2] AS key_tier
FROM listings_by_file
ORDER BY product_daily_id DESC, product_name, units, sku, upc, vendor
