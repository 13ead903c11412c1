-- uses: current_facts
SELECT product_key, date_key, observed_at, price_format, current_price, old_price, is_on_sale,
    is_valid_price
FROM current_facts
