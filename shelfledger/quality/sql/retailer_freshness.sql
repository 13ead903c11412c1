-- uses: current_facts
WITH days AS (
    SELECT price_date, count(*) >= greatest(2, avg(count(*)) OVER () / 10) AS is_busy
    FROM current_facts
    GROUP BY 1
), today AS (
    SELECT coalesce(max(price_date) FILTER (is_busy), max(price_date)) AS day FROM days
), seen AS (
    SELECT vendor, max(observed_at) AS last_seen,
        ((SELECT day FROM today) - max(price_date))::INTEGER AS days_behind
    FROM current_facts
    WHERE price_date <= (SELECT day FROM today)
    GROUP BY 1
)
SELECT vendor, display_name IS NOT NULL AS is_expected, last_seen, days_behind,
    if(last_seen IS NULL, 'missing', if(days_behind > 3, 'stale', 'fresh')) AS status
FROM seen FULL JOIN known_retailers USING (vendor)
WHERE vendor <> 'unknown'
