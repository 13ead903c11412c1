-- uses: price_rows_by_file
SELECT observed_at::DATE AS price_date, count(*) FILTER (file = 'prior') AS stored_rows,
    count(*) FILTER (file = 'current') AS source_rows, source_rows - stored_rows AS missed_rows
FROM price_rows_by_file
WHERE observed_at <= (SELECT max(observed_at) FROM price_rows_by_file WHERE file = 'prior')
GROUP BY 1
HAVING missed_rows <> 0
