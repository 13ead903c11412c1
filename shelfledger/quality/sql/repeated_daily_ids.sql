-- uses: int_products, stg_prices
WITH repeated AS (
    SELECT product_daily_id, count(*) AS listing_rows, count(DISTINCT product_key) AS product_keys
    FROM int_products
    GROUP BY ALL
    HAVING listing_rows > 1
)
SELECT repeated.*, count(observed_at) AS observations,
    observations * (listing_rows - 1) AS extra_fact_rows
FROM repeated
LEFT JOIN stg_prices USING (product_daily_id)
GROUP BY 1, 2, 3
