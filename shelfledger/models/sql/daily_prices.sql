-- uses: current_facts
SELECT DISTINCT ON (product_key, price_date)
    product_key, price_date, vendor, upc_normalized, current_price AS price, old_price, is_on_sale,
    min(current_price) OVER product_day AS low_price,
    max(current_price) OVER product_day AS high_price,
    count(*) OVER product_day AS observations
FROM current_facts
WHERE is_usable AND price_date >= DATE '2024-02-01'
WINDOW product_day AS (PARTITION BY product_key, price_date)
ORDER BY observed_at DESC, current_price, is_on_sale DESC, old_price
