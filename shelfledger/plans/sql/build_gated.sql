-- uses: model_sizes, check_results_by_snapshot
-- Of the checks that data can fail, only those on stg_prices and dim_products block others.
WITH nodes AS (
    SELECT snapshot, model, model AS node, 'OK' AS status, row_count FROM model_sizes
    UNION ALL
    SELECT snapshot, model, concat_ws('.', model, column_name, check_name), status, failures
    FROM check_results_by_snapshot
), gated AS (
    SELECT *, list(if(status = 'ERROR', model, '')) OVER (PARTITION BY snapshot) AS failed,
        CASE model
            WHEN 'fct_prices' THEN list_has_any(failed, ['stg_prices'])
            WHEN 'mart_price_trends' THEN list_has_any(failed, ['stg_prices', 'dim_products'])
        END AS skipped
    FROM nodes
)
SELECT snapshot, node, if(skipped, 'SKIP', status) AS status,
    if(skipped, NULL, row_count) AS row_count
FROM gated
