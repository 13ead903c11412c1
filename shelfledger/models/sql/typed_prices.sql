-- uses: classified_prices
SELECT * EXCLUDE (price_format, current_price, old_price, is_on_sale) FROM classified_prices
