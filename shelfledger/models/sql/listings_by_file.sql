-- The cleaned and identified listings of every product file, labelled by file.
WITH files AS (
    SELECT 'current' AS file, * FROM raw_product
    UNION ALL SELECT 'prior', * FROM prior_product
    UNION ALL SELECT snapshot_date::VARCHAR, * EXCLUDE (snapshot_date) FROM product_snapshots
), trimmed AS (
    SELECT trim(COLUMNS(*), ' ') FROM files WHERE id IS NOT NULL AND NOT contains(vendor, ':')
), listings AS (
    SELECT file, id AS product_daily_id, lower(vendor) AS vendor, product_name,
        nullif(brand, '') AS brand, nullif(units, '') AS units, nullif(sku, '') AS sku,
        nullif(upc, '') AS upc, detail_url
    FROM trimmed
)
SELECT *, lpad(upc, 13, '0') AS upc_normalized,
    vendor || coalesce(
        '|upc|' || upc_normalized, '|sku|' || sku, '|hash|' || md5(concat(product_name, '|', units))
    ) AS stable_product_id,
    md5(stable_product_id) AS product_key
FROM listings
