-- uses: current_facts
SELECT product_key, vendor, upc_normalized, observed_at, current_price, old_price, is_on_sale
FROM current_facts
WHERE is_usable
