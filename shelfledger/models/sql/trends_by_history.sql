-- uses: facts_by_history
SELECT history, vendor, price_month::TIMESTAMP AS price_month, count(*) AS observations,
    quantile_cont(current_price::DECIMAL(11, 3), 0.5)::DOUBLE AS median_price,
    sum(current_price)::DOUBLE / observations AS avg_price,
    min(current_price) AS min_price, max(current_price) AS max_price,
    count(*) FILTER (is_on_sale) AS on_sale_count,
    ((2000 * on_sale_count + observations) // (2 * observations)) / 10 AS pct_on_sale
FROM facts_by_history
WHERE is_usable
GROUP BY 1, 2, 3
