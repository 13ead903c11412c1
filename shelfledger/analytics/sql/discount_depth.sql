-- uses: current_facts
WITH sales AS (
    SELECT *, if(old_price > current_price, (old_price - current_price) / old_price, NULL) AS depth
    FROM current_facts
    WHERE is_usable AND is_on_sale
)
SELECT vendor, price_month, count(*) AS sale_rows, count(*) FILTER (old_price IS NULL) AS unparsed,
    count(*) FILTER (old_price <= current_price) AS no_saving, count(depth) AS discounted,
    avg(depth) AS mean_depth, median(depth) AS median_depth
FROM sales
GROUP BY ALL
