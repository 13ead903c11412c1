-- uses: offenders_by_snapshot
WITH checks AS (
    SELECT model, unnest(column_names) AS column_name, check_name
    FROM (VALUES
        ('stg_products', ['product_daily_id'], 'not_null'),
        ('stg_prices', ['product_daily_id', 'observed_at', 'is_on_sale'], 'not_null'),
        ('dim_date', ['date_key', 'full_date'], 'not_null'),
        ('dim_products', ['product_key', 'vendor'], 'not_null'),
        ('fct_prices', ['product_key', 'date_key', 'is_valid_price'], 'not_null'),
        ('dim_date', ['date_key'], 'unique'),
        ('dim_products', ['product_key'], 'unique'),
        ('stg_prices', ['price_format'], 'accepted_values'),
        ('dim_products', ['key_tier'], 'accepted_values'),
        ('fct_prices', ['product_key', 'date_key'], 'relationships'),
        ('stg_products', ['vendor'], 'known_vendors')
    ) AS listed (model, column_names, check_name)
)
SELECT snapshot, model, column_name, check_name,
    if(
        check_name IN ('not_null', 'relationships'), coalesce(sum(row_count), 0), count(row_count)
    )::BIGINT AS failures,
    if(failures = 0, 'PASS', if(check_name = 'known_vendors', 'WARN', 'ERROR'))
        AS status
FROM (SELECT unnest(['prior', 'current']) AS snapshot, * FROM checks)
LEFT JOIN offenders_by_snapshot USING (snapshot, model, column_name, check_name)
GROUP BY snapshot, model, column_name, check_name
