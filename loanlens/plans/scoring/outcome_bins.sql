-- The repaid and defaulted loans in each tenth, category or missing value of every column.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY number NULLS LAST) - 1 AS below,
        count(number) OVER (PARTITION BY feature) AS present
    FROM $application_cells
    WHERE target IS NOT NULL
)
SELECT
    feature, CASE WHEN number IS NOT NULL THEN below * 10 // present + 1 END AS bin, category,
    min(number) AS low, max(number) AS high,
    count(*) FILTER (target = 0) AS n_repaid, count(*) FILTER (target = 1) AS n_defaults
FROM ranked
GROUP BY ALL
