-- uses: listings_by_file
SELECT product_key, product_daily_id, stable_product_id, upc_normalized, vendor, product_name,
    units, sku, upc
FROM listings_by_file
WHERE file = 'current'
