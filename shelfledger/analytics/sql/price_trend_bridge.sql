-- uses: valid_prices
WITH monthly AS (
    SELECT vendor, product_key, date_trunc('month', observed_at)::DATE AS month, current_price
    FROM valid_prices
), means AS (
    SELECT vendor, product_key, month, avg(current_price) AS mean FROM monthly GROUP BY ALL
), earlier AS (
    SELECT r.vendor, (r.month + INTERVAL 1 MONTH)::DATE AS price_month,
        count(DISTINCT later.product_key) AS kept_products,
        avg(current_price) AS avg_before,
        avg(current_price) FILTER (later.mean IS NOT NULL) AS after_exits,
        avg(later.mean) AS after_repricing
    FROM monthly AS r
    LEFT JOIN means AS later ON later.vendor = r.vendor AND later.product_key = r.product_key
        AND later.month = r.month + INTERVAL 1 MONTH
    GROUP BY 1, 2
), present AS (
    SELECT r.vendor, r.month AS price_month,
        avg(current_price) FILTER (former.mean IS NOT NULL) AS after_mix,
        avg(current_price) AS avg_price
    FROM monthly AS r
    LEFT JOIN means AS former ON former.vendor = r.vendor AND former.product_key = r.product_key
        AND former.month = r.month - INTERVAL 1 MONTH
    GROUP BY 1, 2
)
SELECT * FROM earlier JOIN present USING (vendor, price_month)
