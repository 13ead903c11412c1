-- uses: stg_products
SELECT vendor, count(*) AS row_count
FROM stg_products
ANTI JOIN known_retailers USING (vendor)
WHERE vendor <> 'unknown'
GROUP BY ALL
