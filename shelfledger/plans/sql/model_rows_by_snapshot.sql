-- uses: listings_by_file, products_by_file, facts_by_history, trends_by_history
-- Every row of every model of the prior and the current build; for the marts, with its values.
WITH days AS (
    SELECT history,
        unnest(generate_series(TIMESTAMP '2024-02-01', max(observed_at), INTERVAL 1 DAY)) AS day
    FROM facts_by_history
    GROUP BY history
), every_row (snapshot, model, layer, content) AS (
    SELECT file, 'stg_products', 'staging', NULL FROM listings_by_file
    UNION ALL SELECT history, 'stg_prices', 'staging', NULL FROM facts_by_history
    UNION ALL SELECT file, 'int_products', 'intermediate', NULL FROM listings_by_file
    UNION ALL SELECT file, 'dim_products', 'marts',
        (product_key, vendor, product_name, units, sku, upc)::VARCHAR FROM products_by_file
    UNION ALL SELECT unnest(['prior', 'current']), 'dim_products', 'marts', 'unknown member'
    UNION ALL SELECT history, 'dim_date', 'marts', day::VARCHAR FROM days
    UNION ALL SELECT history, 'fct_prices', 'marts',
        (product_key, observed_at, price_format, current_price, old_price, is_on_sale)::VARCHAR
    FROM facts_by_history
    UNION ALL SELECT history, 'mart_price_trends', 'marts',
        (vendor, price_month, observations, min_price, max_price, on_sale_count)::VARCHAR
    FROM trends_by_history
)
SELECT * FROM every_row WHERE snapshot IN ('prior', 'current')
