-- uses: products_by_file, dim_products
WITH stored AS (
    SELECT * EXCLUDE (file) FROM products_by_file WHERE file = 'prior'
    UNION ALL SELECT * FROM dim_products WHERE product_key = '-1'
)
SELECT *, 'retained' AS merge_action FROM stored ANTI JOIN dim_products USING (product_key)
UNION ALL
SELECT *, 'unchanged' FROM (FROM dim_products INTERSECT FROM stored)
UNION ALL
SELECT *, if(product_key IN (SELECT product_key FROM stored), 'updated', 'inserted')
FROM (FROM dim_products EXCEPT FROM stored)
