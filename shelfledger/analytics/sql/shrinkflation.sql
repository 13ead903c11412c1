-- uses: unit_prices, dim_products
WITH sizes AS (
    SELECT product_key, base_unit, quantity, min(vendor) AS vendor, min(observed_at) AS first_seen,
        median(current_price::DECIMAL(11, 3)) AS price
    FROM unit_prices
    ANTI JOIN (FROM dim_products WHERE ltrim(upc_normalized, '0') = '') USING (product_key)
    GROUP BY 1, 2, 3
)
SELECT product_key, base_unit, quantity AS new_quantity, vendor,
    lag(quantity) OVER in_time AS old_quantity, lag(price) OVER in_time AS price_before,
    price AS price_after, first_seen,
    (price / quantity) / (price_before / old_quantity) AS unit_price_ratio
FROM sizes
WINDOW in_time AS (PARTITION BY product_key, base_unit ORDER BY first_seen, quantity)
QUALIFY quantity < old_quantity AND price * old_quantity > price_before * quantity
