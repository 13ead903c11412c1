-- uses: monthly_prices
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY vendor ORDER BY price_month) AS turn
    FROM monthly_prices
)
SELECT n.vendor, n.price_month, count(p.price) AS matched_products,
    coalesce(exp(avg(ln(n.price / p.price))), 1) AS link,
    100 * product(link) OVER (PARTITION BY n.vendor ORDER BY n.price_month) AS price_index
FROM numbered n
LEFT JOIN numbered p ON p.product_key = n.product_key AND p.turn = n.turn - 1
GROUP BY 1, 2
