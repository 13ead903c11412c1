-- uses: dim_products
WITH named AS (
    SELECT product_key, vendor,
        list_distinct(
            regexp_extract_all(lower(nfc_normalize(product_name)), '[\pL\p{Nd}]+')
        ) AS words
    FROM dim_products
    WHERE vendor <> 'unknown'
), mentions AS (
    SELECT product_key, vendor, len(words) AS size, unnest(words) AS word FROM named
)
SELECT a.product_key AS key_a, b.product_key AS key_b, a.vendor AS vendor_a, b.vendor AS vendor_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM mentions a
JOIN mentions b ON a.word = b.word AND a.product_key < b.product_key AND a.vendor <> b.vendor
GROUP BY 1, 2, 3, 4, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
