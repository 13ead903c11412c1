-- uses: price_changes, daily_prices
WITH rises AS (
    SELECT * FROM price_changes
    WHERE price_change > 0 AND NOT sale_related AND ltrim(upc_normalized, '0') <> ''
), answers AS (
    SELECT l.vendor AS leader, c.vendor AS follower, min(f.price_date - l.price_date) AS days
    FROM rises l
    JOIN (SELECT DISTINCT vendor, upc_normalized FROM daily_prices) c
        ON c.upc_normalized = l.upc_normalized AND c.vendor <> l.vendor
    LEFT JOIN rises f
        ON f.upc_normalized = l.upc_normalized AND f.vendor = c.vendor
        AND f.price_date - l.price_date BETWEEN 1 AND 14
    GROUP BY 1, 2, l.product_key, l.price_date
)
SELECT leader, follower, count(*) AS leader_rises, count(days) AS followed,
    followed / leader_rises AS follow_share, avg(days) AS mean_lag_days
FROM answers
GROUP BY 1, 2
