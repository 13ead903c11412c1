-- Every row of every price file, typed and classified, labelled by file.
WITH files AS (
    SELECT 'current' AS file, NULL::DATE AS delivered_on, * FROM raw_price
    UNION ALL SELECT 'prior', NULL, * FROM prior_price
    UNION ALL SELECT 'feed', * FROM price_feed
), texts AS (
    SELECT file, delivered_on,
        struct_pack(product_id, nowtime, current_price, old_price, price_per_unit, other) AS raw,
        trim(product_id, ' ') AS product_daily_id, trim(nowtime, ' ') AS time_text,
        nullif(trim(current_price, ' '), '') AS current_price_raw,
        nullif(trim(old_price, ' '), '') AS old_price_raw,
        nullif(trim(price_per_unit, ' '), '') AS price_per_unit_raw,
        nullif(trim(other, ' '), '') AS status_note
    FROM files
), parsed AS (
    SELECT * EXCLUDE (time_text),
        CASE WHEN time_text NOT LIKE '0000%' AND regexp_full_match(
            time_text,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d'
            || '(:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?)?'
        ) THEN TRY_CAST(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        END AS observed_at,
        [
            TRY_CAST(regexp_extract(
                translate(price, '$,', ''),
                '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
            ) AS DECIMAL(10, 2))
            FOR price IN [current_price_raw, old_price_raw]
        ] AS amounts
    FROM texts
)
SELECT * EXCLUDE (amounts),
    CASE
        WHEN regexp_matches(current_price_raw, '/lb|/.*g', 'is') THEN 'unit_price'
        WHEN regexp_matches(current_price_raw, '/\$|for', 'i') THEN 'multi_buy'
        WHEN regexp_matches(current_price_raw, 'avg|ea', 'i') THEN 'estimated'
        ELSE if(amounts[1] IS NULL, 'other', 'plain_price')
    END AS price_format,
    amounts[1] AS current_price, amounts[2] AS old_price, old_price_raw IS NOT NULL AS is_on_sale
FROM parsed
