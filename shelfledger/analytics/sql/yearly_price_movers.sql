-- uses: daily_prices
WITH regular AS (
    SELECT vendor, product_key, date_trunc('month', price_date)::DATE AS price_month,
        median(price::DECIMAL(11, 3)) AS price
    FROM daily_prices
    WHERE NOT is_on_sale
    GROUP BY ALL
), moves AS (
    SELECT n.*, y.price AS year_ago_price, if(n.price > y.price, 'up', 'down') AS direction,
        (1000 * n.price)::BIGINT / (1000 * y.price)::BIGINT AS ratio
    FROM regular n
    JOIN regular y
        ON y.product_key = n.product_key AND y.price_month + INTERVAL 1 YEAR = n.price_month
    WHERE n.price <> y.price
)
SELECT vendor, price_month, direction, row_number() OVER (
        PARTITION BY vendor, price_month, direction
        ORDER BY if(ratio > 1, -ratio, ratio), product_key
    )::INTEGER AS place,
    product_key, year_ago_price, price, ratio
FROM moves
QUALIFY place <= 10
