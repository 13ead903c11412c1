-- uses: unit_prices, stg_prices
WITH labels AS (
    SELECT product_daily_id, observed_at, price_per_unit_raw,
        regexp_extract(
            translate(lower(price_per_unit_raw), ' $,', ''),
            '^(\d+(?:\.\d+)?)/([0-9a-z]+)$', ['amount', 'per']
        ) AS label
    FROM stg_prices
), compared AS (
    SELECT product_daily_id, observed_at, product_key, vendor, current_price, base_unit, quantity,
        unit_price, price_per_unit_raw, TRY_CAST(label.amount AS DOUBLE) / parts AS shown_unit_price
    FROM unit_prices
    JOIN labels USING (product_daily_id, observed_at)
    JOIN (
        VALUES ('100g', 'g', 1), ('kg', 'g', 10), ('1kg', 'g', 10), ('100ml', 'ml', 1),
            ('l', 'ml', 10), ('1l', 'ml', 10), ('ea', 'ea', 1), ('1ea', 'ea', 1)
    ) bases(per, base_unit, parts) USING (base_unit)
    WHERE per = label.per
)
SELECT * FROM compared
WHERE round(abs(shown_unit_price - unit_price) - 0.05 * unit_price, 6) > 0.01
