-- uses: facts_by_history
WITH prices AS (
    SELECT history, product_key, observed_at, min(current_price) AS price
    FROM facts_by_history
    WHERE product_key <> '-1'
        AND observed_at <= (SELECT max(observed_at) FROM facts_by_history WHERE history = 'prior')
    GROUP BY ALL
)
SELECT product_key, observed_at,
    CASE WHEN p.history IS NULL THEN 'added' WHEN c.history IS NULL THEN 'removed'
        WHEN p.price IS DISTINCT FROM c.price THEN 'repriced' END AS difference,
    p.price AS prior_value, c.price AS current_value
FROM (FROM prices WHERE history = 'prior') p
FULL JOIN (FROM prices WHERE history = 'current') c USING (product_key, observed_at)
WHERE difference IS NOT NULL
