-- uses: daily_prices, listings_by_file
WITH brands AS (
    SELECT product_key, min(lower(brand)) AS brand
    FROM listings_by_file WHERE file = 'current' GROUP BY 1
)
SELECT brand, count(DISTINCT product_key) AS products, count(DISTINCT vendor) AS vendors,
    if(vendors = 1, min(vendor), NULL) AS exclusive_vendor, count(*) AS product_days,
    median(price::DECIMAL(11, 3)) AS median_price, avg(is_on_sale::INTEGER) AS sale_share
FROM daily_prices
JOIN brands USING (product_key)
WHERE brand IS NOT NULL
GROUP BY brand
