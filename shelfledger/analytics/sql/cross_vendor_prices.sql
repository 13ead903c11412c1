-- uses: barcode_month_prices
SELECT upc_normalized, price_month, count(*) AS vendors, min(price) AS min_price,
    max(price) AS max_price, (max_price - min_price)::DECIMAL(11, 3) AS spread,
    first(vendor ORDER BY price, vendor) AS cheapest_vendor,
    first(vendor ORDER BY price DESC, vendor) AS dearest_vendor
FROM barcode_month_prices
GROUP BY 1, 2
