-- uses: stg_products
WITH texts AS (
    SELECT units, count(*) AS listings, regexp_extract(
        replace(lower(units), ' ', ''), '^(?:(\d+)x)?(\d+(?:\.\d+)?)([a-z]+)$',
        ['packs', 'size', 'unit']
    ) AS part
    FROM stg_products
    WHERE units IS NOT NULL
    GROUP BY units
), amounts AS (
    SELECT units, listings, base, nullif(try(round(
        (coalesce(nullif(part.packs, ''), '1')::BIGINT * part.size::DECIMAL(24, 12)) * factor, 3
    )::DECIMAL(12, 3)), 0) AS quantity
    FROM texts
    LEFT JOIN (VALUES
        ('g', 'g', 1), ('kg', 'g', 1000), ('lb', 'g', 453.59237), ('oz', 'g', 28.349523125),
        ('ml', 'ml', 1), ('l', 'ml', 1000), ('ea', 'ea', 1)
    ) AS known (unit, base, factor) ON known.unit = part.unit
)
SELECT units, listings, if(quantity IS NULL, NULL, base) AS base_unit, quantity FROM amounts
