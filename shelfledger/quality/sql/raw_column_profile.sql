WITH cells AS (
    SELECT 'raw_product' AS table_name, *
    FROM raw_product UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_price', *
    FROM raw_price UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), names AS (
    SELECT 'raw_product' AS table_name, column_name FROM (DESCRIBE SELECT * FROM raw_product)
    UNION ALL SELECT 'raw_price', column_name FROM (DESCRIBE SELECT * FROM raw_price)
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
    row_count - count(cell) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) AS padded_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length
FROM names
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
