-- uses: check_results_by_snapshot
SELECT * EXCLUDE (snapshot) FROM check_results_by_snapshot WHERE snapshot = 'current'
