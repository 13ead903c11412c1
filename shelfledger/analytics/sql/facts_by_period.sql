-- uses: current_facts
-- Each fact of a known vendor within the calendar, once for every period that contains it.
SELECT *, unnest([
    strftime(price_date, '%Y-%m'), year(price_date) || '-Q' || quarter(price_date),
    year(price_date)::VARCHAR, 'all'
]) AS period
FROM current_facts
WHERE vendor <> 'unknown' AND price_date >= DATE '2024-02-01'
