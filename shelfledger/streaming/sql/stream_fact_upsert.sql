-- uses: facts_by_history
SELECT product_daily_id, product_key, date_key, observed_at, price_format, current_price, old_price,
    is_on_sale, is_valid_price
FROM facts_by_history
WHERE history = 'feed'
