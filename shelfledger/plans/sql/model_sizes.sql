-- uses: model_rows_by_snapshot
WITH models AS (
    SELECT unnest(['prior', 'current']) AS snapshot, *
    FROM (VALUES
        ('stg_products', 'staging'), ('stg_prices', 'staging'), ('int_products', 'intermediate'),
        ('dim_products', 'marts'), ('dim_date', 'marts'), ('fct_prices', 'marts'),
        ('mart_price_trends', 'marts')
    ) AS names (model, layer)
)
SELECT m.*, count(r.model) AS row_count
FROM models m
LEFT JOIN model_rows_by_snapshot r ON r.snapshot = m.snapshot AND r.model = m.model
GROUP BY ALL
