-- uses: products_by_file
SELECT * EXCLUDE (file) FROM products_by_file WHERE file = 'current'
UNION ALL
VALUES ('-1', 'unknown', 'unknown', 'Unknown Product', NULL, NULL, NULL, NULL, 'unknown')
