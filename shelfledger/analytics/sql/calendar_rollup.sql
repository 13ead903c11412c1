-- uses: facts_by_period
SELECT vendor, period, count(*) AS observations, count(DISTINCT product_key) AS products,
    count(*) FILTER (is_on_sale) AS on_sale_count, avg(current_price) AS avg_price,
    median(current_price::DECIMAL(11, 3))::DOUBLE AS median_price
FROM facts_by_period
WHERE is_usable
GROUP BY GROUPING SETS ((vendor, period), (period))
