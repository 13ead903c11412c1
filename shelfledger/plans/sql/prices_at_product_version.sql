-- uses: valid_prices, product_versions
SELECT p.product_key, observed_at, current_price, version, product_name, units
FROM valid_prices p
LEFT JOIN product_versions v
    ON v.product_key = p.product_key AND valid_from <= observed_at::DATE
    AND (valid_to IS NULL OR observed_at::DATE < valid_to)
