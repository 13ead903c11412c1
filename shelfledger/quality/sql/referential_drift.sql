-- uses: appended_price_rows, keys_by_file
SELECT date_trunc('month', observed_at)::DATE AS price_month, count(*) AS observations,
    count(later.product_key) AS matched, matched / observations AS match_rate,
    count(earlier.product_key) FILTER (NOT is_new AND later.product_key IS NULL) AS lost,
    count(*) FILTER (NOT is_new AND later.product_key <> earlier.product_key) AS mismatched
FROM (SELECT DISTINCT product_daily_id AS id, observed_at, is_new FROM appended_price_rows)
LEFT JOIN keys_by_file later ON later.file = 'current' AND later.product_daily_id = id
LEFT JOIN keys_by_file earlier ON earlier.file = 'prior' AND earlier.product_daily_id = id
WHERE observed_at IS NOT NULL
GROUP BY 1
