-- uses: typed_prices
WITH days AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-02-01', max(observed_at), INTERVAL 1 DAY)) AS d
    FROM typed_prices
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS full_date,
    year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
    strftime(d, '%b') AS month_name, day(d)::INTEGER AS day_of_month, strftime(d, '%a') AS day_name,
    week(d)::INTEGER AS week_of_year, isodow(d) > 5 AS is_weekend
FROM days
