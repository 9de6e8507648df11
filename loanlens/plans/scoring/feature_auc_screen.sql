-- The AUC follows from the sum of the defaulters' mid-ranks.
WITH features AS (
    SELECT column_name AS feature
    FROM (DESCRIBE application_train)
    WHERE column_type IN ('INTEGER', 'DOUBLE') AND column_name != 'target'
), ranked AS (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mid_rank
    FROM (SELECT TRY_CAST(COLUMNS(*) AS DOUBLE) FROM $all_applications WHERE target IS NOT NULL)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (target))))
    WINDOW by_value AS (PARTITION BY feature ORDER BY x NULLS LAST)
), totals AS (
    SELECT
        feature,
        count(x) AS n_present,
        count(target) - count(x) AS n_missing,
        count(DISTINCT x) AS n_distinct,
        count(x) FILTER (target = 1) AS n_defaults,
        sum(mid_rank * target) FILTER (x IS NOT NULL) AS rank_sum
    FROM features LEFT JOIN ranked USING (feature)
    GROUP BY feature
)
SELECT
    feature, n_present, n_missing, n_distinct,
    (rank_sum - n_defaults * (n_defaults + 1) / 2) / nullif(n_defaults * (n_present - n_defaults), 0) AS auc
FROM totals
