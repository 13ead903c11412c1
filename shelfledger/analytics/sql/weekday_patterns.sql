-- uses: daily_steps
SELECT vendor, strftime(price_date, '%a') AS day_name, isodow(price_date) > 5 AS is_weekend,
    count(*) AS pairs, count(*) FILTER (price <> previous_price) AS changes,
    count(*) FILTER (is_on_sale > was_on_sale) AS sale_starts,
    count(*) FILTER (is_on_sale < was_on_sale) AS sale_ends, changes / pairs AS change_share
FROM daily_steps
WHERE price_date = previous_date + 1
GROUP BY 1, 2, 3
