-- uses: daily_prices
WITH steps AS (
    SELECT *, price / lag(price) OVER (PARTITION BY product_key ORDER BY price_date) AS ratio
    FROM daily_prices
    WHERE NOT is_on_sale
)
SELECT vendor, date_trunc('month', price_date)::DATE AS price_month, count(*) AS pairs,
    count(*) FILTER (ratio > 1) AS rises, count(*) FILTER (ratio < 1) AS cuts,
    (rises + cuts) / pairs AS change_share,
    median(ratio) FILTER (ratio > 1) AS median_rise, median(ratio) FILTER (ratio < 1) AS median_cut
FROM steps
WHERE ratio IS NOT NULL
GROUP BY 1, 2
