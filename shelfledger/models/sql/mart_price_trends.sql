-- uses: trends_by_history
SELECT * EXCLUDE (history) FROM trends_by_history WHERE history = 'current'
