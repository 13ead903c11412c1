-- uses: listings_by_file
SELECT file, product_daily_id, min(product_key) AS product_key FROM listings_by_file GROUP BY ALL
