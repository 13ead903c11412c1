-- uses: current_facts
SELECT vendor, price_month, price_format, count(*) AS observations,
    count(*) / sum(count(*)) OVER (PARTITION BY vendor, price_month) AS share
FROM current_facts
GROUP BY 1, 2, 3
