-- The AUC follows from the sum of the defaulters' mid-ranks.
WITH scores AS (
    SELECT score_name, unnest([0, (sk_id_curr % 5 + 5) % 5 + 1]) AS fold, target, score
    FROM $application_train UNPIVOT (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
    WHERE target IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER by_risk + count(*) OVER by_risk) / 2 AS mid_rank
    FROM scores
    WINDOW by_risk AS (PARTITION BY score_name, fold ORDER BY score DESC)
), wanted AS (
    SELECT 'ext_source_' || number AS score_name, unnest(range(6)) AS fold FROM range(1, 4) AS sources (number)
)
SELECT
    score_name,
    fold,
    count(*) FILTER (target = 1) AS n_defaults,
    count(*) FILTER (target = 0) AS n_repaid,
    (sum(mid_rank * target) - n_defaults * (n_defaults + 1) / 2) / nullif(n_defaults * n_repaid, 0) AS auc
FROM wanted LEFT JOIN ranked USING (score_name, fold)
GROUP BY score_name, fold
