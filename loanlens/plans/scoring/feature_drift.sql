WITH ranked AS (
    SELECT
        *,
        count(number) FILTER (origin = 'train') OVER (PARTITION BY feature ORDER BY number NULLS LAST)
            - count(number) FILTER (origin = 'train') OVER (PARTITION BY feature, number) AS below,
        count(number) FILTER (origin = 'train') OVER (PARTITION BY feature) AS present
    FROM $application_cells
), bins AS (
    SELECT
        feature, category, CASE WHEN number IS NOT NULL THEN least(below * 10 // greatest(present, 1), 9) END AS bin,
        count(*) FILTER (origin = 'train') AS n_train, count(*) FILTER (origin = 'test') AS n_test
    FROM ranked
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        CAST(bin IS NULL AND category IS NULL AS INTEGER) AS is_missing,
        (n_train + 0.5) / (nullif(sum(n_train) OVER whole, 0) + count(*) OVER whole / 2) AS expected,
        (n_test + 0.5) / (nullif(sum(n_test) OVER whole, 0) + count(*) OVER whole / 2) AS actual
    FROM bins
    WINDOW whole AS (PARTITION BY feature)
)
SELECT
    feature,
    count(*) AS n_bins,
    coalesce(sum(n_test) FILTER (n_train = 0), 0) AS n_unseen,
    sum(n_train * is_missing) / nullif(sum(n_train), 0) AS train_missing_share,
    sum(n_test * is_missing) / nullif(sum(n_test), 0) AS test_missing_share,
    sum((actual - expected) * ln(actual / expected)) AS stability_index
FROM shares
GROUP BY feature
