-- uses: facts_by_history
WITH steps AS (
    SELECT *, lag(observed_at) OVER (PARTITION BY vendor ORDER BY observed_at) AS previous_at
    FROM facts_by_history
    WHERE history = 'feed' AND vendor <> 'unknown'
), placed AS (
    SELECT *, max(observed_at) FILTER (
        previous_at IS NULL OR observed_at > previous_at + INTERVAL 30 MINUTES
    ) OVER (PARTITION BY vendor ORDER BY observed_at) AS session_start
    FROM steps
)
SELECT vendor, session_start, max(observed_at) AS session_end, count(*) AS observations,
    count(DISTINCT product_key) AS products
FROM placed
GROUP BY ALL
