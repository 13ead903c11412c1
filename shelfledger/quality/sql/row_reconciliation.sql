-- uses: quarantine_prices, current_facts
SELECT (SELECT count(*) FROM raw_price) AS raw_rows,
    (SELECT count(*) FROM quarantine_prices WHERE reason = 'bad_time') AS bad_time,
    (SELECT count(*) FROM quarantine_prices WHERE reason = 'duplicate') AS duplicates,
    count(*) AS fact_rows,
    count(*) FILTER (product_key = '-1') AS orphans,
    count(*) FILTER (product_key <> '-1' AND vendor = 'unknown') AS unknown_vendor,
    count(*) FILTER (vendor <> 'unknown' AND price_format <> 'plain_price') AS not_plain,
    count(*) FILTER (vendor <> 'unknown' AND current_price <= 0) AS not_positive,
    count(*) FILTER (vendor <> 'unknown' AND current_price >= 1000) AS over_cap,
    count(*) FILTER (is_usable) AS mart_observations
FROM current_facts
