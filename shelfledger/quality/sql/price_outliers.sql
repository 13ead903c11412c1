-- uses: current_facts
SELECT product_key, vendor, observed_at, current_price,
    median(current_price::DECIMAL(11, 3)) OVER product_month AS median_price,
    CASE WHEN current_price > 4 * median_price THEN 'high'
        WHEN 4 * current_price < median_price THEN 'low' END AS direction
FROM current_facts
WHERE is_usable
WINDOW product_month AS (PARTITION BY product_key, price_month)
QUALIFY direction IS NOT NULL AND count(*) OVER product_month >= 5
