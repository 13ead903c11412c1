-- uses: current_facts
SELECT price_month, count(*) AS observations, count(*) FILTER (product_key <> '-1') AS matched,
    matched / observations AS match_rate
FROM current_facts
GROUP BY price_month
