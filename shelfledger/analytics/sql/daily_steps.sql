-- uses: daily_prices
SELECT *, lag(price_date) OVER days AS previous_date, lag(price) OVER days AS previous_price,
    lag(is_on_sale) OVER days AS was_on_sale
FROM daily_prices
WINDOW days AS (PARTITION BY product_key ORDER BY price_date)
