-- uses: current_facts
WITH days AS (
    SELECT vendor, price_month, bool_or(status_note ILIKE '%out of stock%') AS is_out,
        bool_or(is_on_sale) AS on_sale
    FROM current_facts
    WHERE vendor <> 'unknown'
    GROUP BY vendor, price_month, product_key, price_date
)
SELECT vendor, price_month, count(*) AS product_days, count(*) FILTER (is_out) AS out_days,
    count(*) FILTER (on_sale) AS sale_days, count(*) FILTER (is_out AND on_sale) AS sale_out_days,
    out_days / product_days AS out_rate
FROM days
GROUP BY 1, 2
