-- uses: price_rows_by_file
WITH marked AS (
    SELECT *, max(observed_at) OVER (
        ORDER BY delivered_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS mark
    FROM price_rows_by_file
    WHERE file = 'feed'
)
SELECT delivered_on, raw.*
FROM marked
WHERE observed_at > mark OR delivered_on = (SELECT max(delivered_on) FROM marked WHERE mark IS NULL)
