-- uses: facts_by_history, keys_by_file
WITH candidates (turn, candidate, products, prices, product_rows, price_rows) AS (
    SELECT 1, 'prior', 'prior', 'prior',
        (SELECT count(*) FROM prior_product), (SELECT count(*) FROM prior_price)
    UNION ALL SELECT 2, 'mixed', 'current', 'prior',
        (SELECT count(*) FROM raw_product), (SELECT count(*) FROM prior_price)
    UNION ALL SELECT 3, 'current', 'current', 'current',
        (SELECT count(*) FROM raw_product), (SELECT count(*) FROM raw_price)
), rated AS (
    SELECT c.*, count(k.product_key) / nullif(count(f.observed_at), 0) AS match_rate
    FROM candidates c
    LEFT JOIN facts_by_history f ON f.history = c.prices
    LEFT JOIN keys_by_file k ON k.file = c.products AND k.product_daily_id = f.product_daily_id
    GROUP BY ALL
)
SELECT candidate, match_rate, coalesce(match_rate >= 0.5, false) AS published,
    coalesce(last(if(published, product_rows, NULL) IGNORE NULLS) OVER turns, 0)
        AS live_product_rows,
    coalesce(last(if(published, price_rows, NULL) IGNORE NULLS) OVER turns, 0) AS live_price_rows
FROM rated
WINDOW turns AS (ORDER BY turn)
