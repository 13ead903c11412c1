-- uses: keys_by_file
WITH today AS (SELECT * FROM keys_by_file WHERE file = 'current')
SELECT p.product_daily_id AS prior_id, p.product_key,
    (SELECT max(product_daily_id) FROM today WHERE product_key = p.product_key) AS current_id,
    CASE WHEN c.product_key = p.product_key THEN 'kept'
        WHEN c.product_key IS NULL THEN 'retired' ELSE 'reused' END AS id_status
FROM keys_by_file p
LEFT JOIN today c USING (product_daily_id)
WHERE p.file = 'prior'
