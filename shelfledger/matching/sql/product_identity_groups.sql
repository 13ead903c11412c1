-- uses: int_products
WITH RECURSIVE traits AS (
    SELECT product_key, unnest([
        if(ltrim(upc_normalized, '0') <> '', [upc_normalized], NULL),
        if(sku IS NOT NULL, [vendor, sku], NULL),
        if(product_name <> '', [vendor, product_name, coalesce(units, '')], NULL)
    ]) AS trait
    FROM int_products
), links AS (
    SELECT DISTINCT a.product_key AS here, b.product_key AS there
    FROM traits a
    JOIN traits b USING (trait)
), reach (product_key, reached) AS (
    SELECT product_key, product_key FROM int_products
    UNION
    SELECT product_key, there FROM reach JOIN links ON here = reached
), members AS (
    SELECT product_key, min(reached) AS group_key FROM reach GROUP BY ALL
)
SELECT DISTINCT product_key, group_key,
    count(DISTINCT product_key) OVER (PARTITION BY group_key) AS group_size,
    count(DISTINCT vendor) OVER (PARTITION BY group_key) AS vendors
FROM members
JOIN int_products USING (product_key)
