-- uses: price_rows_by_file
-- The raw price table after the current file is loaded past the prior file's high-water mark.
WITH load AS (
    SELECT max(observed_at) FILTER (file = 'prior') AS mark,
        count(*) FILTER (file = 'current') AS arriving
    FROM price_rows_by_file
)
SELECT *, file = 'current' AS is_new
FROM price_rows_by_file
WHERE file = 'prior' AND (SELECT mark IS NOT NULL OR arriving = 0 FROM load)
    OR file = 'current' AND (SELECT mark IS NULL OR observed_at > mark FROM load)
