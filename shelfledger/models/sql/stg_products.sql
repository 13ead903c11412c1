-- uses: listings_by_file
SELECT product_daily_id, vendor, product_name, brand, units, sku, upc, detail_url
FROM listings_by_file
WHERE file = 'current'
