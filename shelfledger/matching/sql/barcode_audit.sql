-- uses: int_products
SELECT vendor,
    CASE WHEN upc IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(upc, '[0-9]+') THEN 'not_digits'
        WHEN ltrim(upc, '0') = '' THEN 'all_zeros'
        WHEN length(upc) > 13 THEN 'too_long'
        WHEN list_sum(
            [(ascii(upc_normalized[i]) - 48) * (3 - 2 * (i % 2)) FOR i IN range(1, 14)]
        ) % 10 > 0
            THEN 'bad_check_digit'
        ELSE 'valid' END AS verdict,
    count(*) AS listings, count(*) / sum(count(*)) OVER (PARTITION BY vendor) AS share
FROM int_products
GROUP BY 1, 2
