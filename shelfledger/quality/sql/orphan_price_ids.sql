-- uses: current_facts, quarantine_products
SELECT product_daily_id, count(*) AS observations, min(observed_at) AS first_seen,
    max(observed_at) AS last_seen,
    if(product_daily_id IN (SELECT trim(id, ' ') FROM quarantine_products),
        'quarantined', 'unlisted')
        AS cause
FROM current_facts
WHERE product_key = '-1' AND product_daily_id IS NOT NULL
GROUP BY product_daily_id
