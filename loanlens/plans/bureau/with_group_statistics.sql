WITH loans AS $bureau, totals AS (
    SELECT
        credit_type,
        credit_active,
        avg(amt_credit_sum) AS group_mean,
        median(amt_credit_sum) AS group_median,
        stddev_samp(amt_credit_sum) AS group_std,
        coalesce(sum(amt_credit_sum), 0) AS group_sum
    FROM loans
    GROUP BY credit_type, credit_active
)
SELECT sk_id_bureau, group_mean, group_median, group_std, group_sum
FROM loans LEFT JOIN totals USING (credit_type, credit_active)
