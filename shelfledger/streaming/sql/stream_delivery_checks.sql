-- uses: price_rows_by_file, stg_products
WITH delivered AS (
    SELECT *, product_daily_id IN (SELECT product_daily_id FROM stg_products) AS listed,
        min(delivered_on) OVER (PARTITION BY product_daily_id, observed_at) AS first_delivery
    FROM price_rows_by_file
    WHERE file = 'feed'
)
SELECT delivered_on, count(*) AS received_rows, count(*) - count(observed_at) AS bad_time,
    count(*) - count(product_daily_id) AS null_id,
    count(*) FILTER (price_format <> 'plain_price') AS not_plain,
    count(*) FILTER (listed) AS matched, matched / received_rows AS match_rate,
    count(product_daily_id) FILTER (observed_at IS NOT NULL AND first_delivery < delivered_on)
        AS resent
FROM delivered
GROUP BY delivered_on
