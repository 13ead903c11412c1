WITH ids AS (
    SELECT trim(product_id, ' ') AS product_daily_id FROM raw_price WHERE product_daily_id <> ''
)
SELECT product_daily_id, count(*) AS estimated_rows, (SELECT count(*) FROM ids) AS total_rows
FROM ids
GROUP BY product_daily_id
HAVING count(*) >= 0.0015 * (SELECT count(*) FROM ids)
