-- uses: daily_prices
SELECT d.product_key, d.price_date, d.vendor, d.price, d.old_price,
    max(e.high_price) AS highest_charged, count(*) FILTER (NOT e.is_on_sale) AS regular_days
FROM daily_prices d
JOIN daily_prices e
    ON e.product_key = d.product_key AND d.price_date - e.price_date BETWEEN 1 AND 30
WHERE d.is_on_sale AND d.old_price > d.price
GROUP BY ALL
HAVING regular_days >= 1 AND d.old_price > highest_charged
