-- uses: products_by_file
WITH dates AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS turn
    FROM (SELECT DISTINCT snapshot_date FROM product_snapshots)
), islands AS (
    SELECT *, turn - row_number() OVER (
        PARTITION BY product_key, product_name, units, sku ORDER BY turn
    ) AS island
    FROM products_by_file
    JOIN dates ON file = snapshot_date::VARCHAR
), runs AS (
    SELECT product_key, product_name, units, sku, min(snapshot_date) AS valid_from,
        max(turn) + 1 AS turn
    FROM islands
    GROUP BY product_key, product_name, units, sku, island
)
SELECT product_key,
    row_number() OVER (PARTITION BY product_key ORDER BY valid_from)::INTEGER AS version,
    product_name, units, sku, valid_from, snapshot_date AS valid_to, valid_to IS NULL AS is_current
FROM runs
LEFT JOIN dates USING (turn)
