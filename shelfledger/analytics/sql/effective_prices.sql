-- uses: stg_prices
WITH forms AS (
    SELECT *, translate(lower(current_price_raw), ' ,', '') AS compact,
        regexp_extract(
            compact, '^(\d+)(?:/\$|for|for\$)(\d+(?:\.\d+)?)$', ['pieces', 'amount']
        ) AS deal,
        regexp_extract(
            compact, '^\$?(\d+(?:\.\d+)?)(/kg|/100g|/lb|avg|ea|/ea|avg/ea)$', ['amount', 'per']
        ) AS rate
    FROM stg_prices
    WHERE price_format IN ('unit_price', 'multi_buy', 'estimated')
)
SELECT product_daily_id, observed_at, price_format, current_price_raw,
    coalesce(
        TRY_CAST(deal.amount AS DOUBLE) / nullif(TRY_CAST(deal.pieces AS DOUBLE), 0),
        TRY_CAST(rate.amount AS DOUBLE)
            / CASE rate.per WHEN '/100g' THEN 0.1 WHEN '/lb' THEN 0.45359237 ELSE 1 END
    ) AS effective_price,
    CASE WHEN rate.per IN ('/kg', '/100g', '/lb') THEN 'kg'
        WHEN effective_price IS NOT NULL THEN 'each' END AS basis
FROM forms
