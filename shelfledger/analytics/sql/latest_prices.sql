-- uses: daily_prices, dim_products
SELECT product_key, d.vendor, product_name, price_date, price, is_on_sale,
    (max(price_date) OVER () - price_date)::INTEGER AS age_days,
    min(price) OVER lookback AS low_90, max(price) OVER lookback AS high_90,
    coalesce(price < low_90, false) AS is_new_low
FROM daily_prices d
JOIN dim_products USING (product_key)
WINDOW lookback AS (
    PARTITION BY product_key ORDER BY price_date
    RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY price_date = max(price_date) OVER (PARTITION BY product_key)
