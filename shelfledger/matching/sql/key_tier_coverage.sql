-- uses: dim_products, int_products
SELECT d.vendor, key_tier, count(DISTINCT product_key) AS products,
    count(DISTINCT product_daily_id) AS daily_ids,
    products / sum(products) OVER (PARTITION BY d.vendor) AS product_share
FROM dim_products d
JOIN int_products USING (product_key)
GROUP BY 1, 2
