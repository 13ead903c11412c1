-- uses: trends_by_history, facts_by_history
SELECT * EXCLUDE (history),
    price_month IN (SELECT price_month FROM facts_by_history WHERE history = 'feed') AS refreshed
FROM trends_by_history
WHERE history = 'merged'
