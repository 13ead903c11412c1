-- uses: daily_prices
WITH carried AS (
    SELECT * REPLACE (price_date + age_days AS price_date)
    FROM (SELECT *, unnest(range(8))::INTEGER AS age_days FROM daily_prices)
)
SELECT DISTINCT ON (product_key, price_date)
    product_key, price_date, vendor, price, is_on_sale, age_days
FROM carried
WHERE price_date <= (SELECT max(price_date) FROM daily_prices)
ORDER BY age_days
