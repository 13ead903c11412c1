-- uses: daily_steps
SELECT product_key, price_date, vendor, upc_normalized, previous_date, previous_price, price,
    (price - previous_price)::DECIMAL(10, 2) AS price_change,
    is_on_sale OR was_on_sale AS sale_related
FROM daily_steps
WHERE price <> previous_price
