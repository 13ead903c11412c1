-- uses: current_facts
WITH present AS (
    SELECT vendor, product_key, price_month,
        min(price_month) OVER (PARTITION BY product_key) AS first_month
    FROM current_facts
    WHERE vendor <> 'unknown' AND price_date >= DATE '2024-02-01'
    GROUP BY 1, 2, 3
), carried AS (
    SELECT vendor, product_key, (price_month + INTERVAL 1 MONTH)::DATE AS price_month,
        true AS before
    FROM present
)
SELECT vendor, price_month, count(first_month) AS products,
    count(*) FILTER (first_month = price_month) AS new_products,
    count(first_month) FILTER (before) AS continued,
    products - new_products - continued AS returned,
    count(*) FILTER (first_month IS NULL) AS dropped
FROM present
FULL JOIN carried USING (vendor, product_key, price_month)
GROUP BY 1, 2
HAVING products > 0
