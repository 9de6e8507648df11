WITH states AS (
    SELECT *, 1 + len([edge FOR edge IN [0, 30, 60, 90] IF dpd > edge]) AS bucket FROM $reported_months
)
SELECT
    earlier.product,
    earlier.bucket AS from_bucket,
    later.bucket AS to_bucket,
    count(*) AS n_moves,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.product, earlier.bucket) AS roll_rate
FROM states AS earlier
JOIN states AS later
    ON later.product = earlier.product AND later.sk_id_prev = earlier.sk_id_prev AND later.month = earlier.month + 1
GROUP BY earlier.product, earlier.bucket, later.bucket
