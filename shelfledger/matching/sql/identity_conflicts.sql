-- uses: int_products
SELECT product_key, stable_product_id, count(DISTINCT product_daily_id) AS daily_ids,
    count(DISTINCT nullif(lower(product_name), '')) AS names,
    count(DISTINCT replace(lower(units), ' ', '')) AS unit_texts,
    count(DISTINCT sku) AS skus, count(DISTINCT ltrim(upc, '0')) AS barcodes
FROM int_products
GROUP BY ALL
HAVING greatest(names, unit_texts, skus, barcodes) > 1
