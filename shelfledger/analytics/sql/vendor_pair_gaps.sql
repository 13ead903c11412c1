-- uses: daily_prices
SELECT a.vendor AS vendor_a, b.vendor AS vendor_b, count(*) AS comparisons,
    count(DISTINCT upc_normalized) AS barcodes, count(*) FILTER (a.price < b.price) AS a_cheaper,
    count(*) FILTER (a.price > b.price) AS b_cheaper,
    count(*) FILTER (a.price = b.price) AS same_price,
    exp(avg(ln(a.price / b.price))) AS price_ratio
FROM daily_prices a
JOIN daily_prices b USING (upc_normalized, price_date)
WHERE a.vendor < b.vendor AND ltrim(upc_normalized, '0') <> ''
GROUP BY 1, 2
