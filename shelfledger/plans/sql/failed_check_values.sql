-- uses: offenders_by_snapshot
SELECT * EXCLUDE (snapshot) FROM offenders_by_snapshot WHERE snapshot = 'current'
