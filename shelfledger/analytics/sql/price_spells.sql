-- uses: daily_prices
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY price_date)
        - row_number() OVER (PARTITION BY product_key, price, is_on_sale ORDER BY price_date)
        AS island
    FROM daily_prices
)
SELECT product_key, min(price_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY product_key ORDER BY valid_from) AS valid_to,
    max(price_date) AS last_seen, price, is_on_sale, count(*) AS days_observed
FROM islands
GROUP BY product_key, price, is_on_sale, island
