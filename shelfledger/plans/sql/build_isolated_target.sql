-- uses: model_sizes, model_rows_by_snapshot
WITH copies AS (
    SELECT model, count(*) FILTER (snapshot = 'prior') AS live,
        count(*) FILTER (snapshot = 'current') AS trial
    FROM model_rows_by_snapshot
    GROUP BY model, content
)
SELECT model, coalesce(sum(live), 0)::BIGINT AS production_rows,
    coalesce(sum(trial), 0)::BIGINT AS candidate_rows,
    sum(greatest(live - trial, 0))::BIGINT AS only_production,
    sum(greatest(trial - live, 0))::BIGINT AS only_candidate
FROM model_sizes
LEFT JOIN copies USING (model)
WHERE layer = 'marts' AND snapshot = 'current'
GROUP BY model
