-- uses: current_facts
WITH seen AS (
    SELECT * FROM current_facts WHERE vendor <> 'unknown' AND price_date >= DATE '2024-02-01'
), span AS (
    SELECT vendor,
        unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE
            AS price_date
    FROM seen
    GROUP BY vendor
), days AS (
    SELECT vendor, price_date, count(DISTINCT product_key) AS products
    FROM span
    LEFT JOIN seen USING (vendor, price_date)
    GROUP BY ALL
)
SELECT *, median(products) OVER (
    PARTITION BY vendor ORDER BY price_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
) AS usual_products
FROM days
QUALIFY products = 0 OR 2 * products < usual_products
