SELECT
    age_range,
    credit_to_annuity_group,
    count(*) AS n_rows,
    count(*) FILTER (target = 1) AS n_defaults,
    n_defaults / n_rows AS default_rate,
    median(amt_income_total) AS income_median
FROM $all_applications
WHERE is_valid AND target IS NOT NULL
GROUP BY age_range, credit_to_annuity_group
