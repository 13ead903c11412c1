-- uses: daily_steps, daily_prices
WITH sale_days AS (
    SELECT *, max(price_date) FILTER (
        (was_on_sale AND price_date - previous_date <= 7) IS NOT TRUE
    ) OVER (PARTITION BY product_key ORDER BY price_date) AS start_date
    FROM daily_steps
    WHERE is_on_sale
), runs AS (
    SELECT product_key, start_date, vendor, max(price_date) AS end_date, count(*) AS days_observed,
        min(price) AS lowest_price
    FROM sale_days
    GROUP BY ALL
), regular AS (
    SELECT * FROM daily_prices WHERE NOT is_on_sale
)
SELECT runs.*, b.price AS price_before, a.price AS price_after
FROM runs
ASOF LEFT JOIN regular b ON b.product_key = runs.product_key AND start_date > b.price_date
ASOF LEFT JOIN regular a ON a.product_key = runs.product_key AND end_date < a.price_date
