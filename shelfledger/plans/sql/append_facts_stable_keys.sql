-- uses: facts_by_history
SELECT product_key, date_key, observed_at, price_format, current_price, old_price, is_on_sale,
    is_valid_price, history = 'current' AS is_new
FROM facts_by_history
WHERE history = 'prior' OR history = 'current' AND coalesce(
    observed_at > (SELECT max(observed_at) FROM facts_by_history WHERE history = 'prior'), true
)
