-- uses: facts_by_history
SELECT * FROM facts_by_history WHERE history = 'current'
