-- uses: classified_prices
SELECT price_format, regexp_replace(lower(current_price_raw), '[0-9]+', '9', 'g') AS shape,
    count(*) AS row_count, count(DISTINCT current_price_raw) AS distinct_texts,
    min(current_price_raw) AS example
FROM classified_prices
WHERE price_format <> 'plain_price' AND current_price_raw IS NOT NULL
GROUP BY ALL
