-- uses: current_facts
SELECT upc_normalized, price_month, vendor, median(current_price::DECIMAL(11, 3)) AS price
FROM current_facts
WHERE is_usable AND ltrim(upc_normalized, '0') <> ''
GROUP BY 1, 2, 3
QUALIFY count(*) OVER (PARTITION BY upc_normalized, price_month) > 1
