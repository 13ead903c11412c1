-- uses: facts_by_history
WITH versions AS (
    SELECT history, (product_daily_id, observed_at)::VARCHAR AS observation,
        struct_pack(
            product_daily_id, observed_at, current_price_raw, old_price_raw, price_per_unit_raw,
            status_note, price_format, current_price, old_price, is_on_sale
        ) AS content
    FROM facts_by_history
), compared AS (
    SELECT any_value(content) FILTER (history = 'current') AS earlier,
        any_value(content) FILTER (history = 'merged') AS merged
    FROM versions
    GROUP BY observation
    HAVING bool_or(history = 'feed')
)
SELECT merged.*,
    CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier IS DISTINCT FROM merged THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM compared
