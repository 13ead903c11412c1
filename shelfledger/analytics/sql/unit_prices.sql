-- uses: stg_prices, int_products, pack_sizes
WITH listings AS (
    SELECT DISTINCT ON (product_daily_id) * FROM int_products ORDER BY product_key, units, vendor
)
SELECT product_daily_id, observed_at, product_key, vendor, current_price, base_unit, quantity,
    current_price / quantity * if(base_unit = 'ea', 1, 100) AS unit_price
FROM stg_prices
JOIN listings USING (product_daily_id)
JOIN pack_sizes USING (units)
WHERE current_price > 0 AND current_price < 1000 AND vendor <> 'unknown' AND quantity IS NOT NULL
