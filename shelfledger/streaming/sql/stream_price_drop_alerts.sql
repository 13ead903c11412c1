-- uses: facts_by_history
WITH candidates AS (
    SELECT DISTINCT ON (product_key, delivered_on)
        product_key, delivered_on, vendor, observed_at, current_price AS price
    FROM facts_by_history
    WHERE history = delivered_on::VARCHAR AND is_usable
    ORDER BY observed_at DESC, current_price
)
SELECT c.*, max(e.observed_at) AS previous_at,
    first(e.price ORDER BY e.observed_at DESC, e.delivered_on) AS previous_price
FROM candidates c
JOIN candidates e ON e.product_key = c.product_key AND e.delivered_on < c.delivered_on
GROUP BY ALL
HAVING c.observed_at > previous_at AND 10 * c.price <= 9 * previous_price
