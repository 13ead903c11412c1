-- uses: daily_prices
SELECT vendor, product_key, date_trunc('month', price_date)::DATE AS price_month,
    median(price::DECIMAL(11, 3)) AS price
FROM daily_prices
GROUP BY ALL
