-- Every bureau loan with its report summary, ratios and the means of its length cohort.
WITH loans AS (
    SELECT
        *,
        status_1 + status_2 + status_3 + status_4 + status_5 AS status_12345,
        amt_credit_sum / nullif(amt_credit_sum_debt, 0) AS debt_percentage,
        amt_credit_sum - amt_credit_sum_debt AS debt_credit_diff,
        amt_credit_sum / nullif(amt_annuity, 0) AS credit_to_annuity_ratio,
        days_credit_enddate - days_enddate_fact AS enddate_dif,
        months_balance_size IS NOT NULL AS reported
    FROM $bureau LEFT JOIN $bureau_balance_features USING (sk_id_bureau)
)
SELECT
    *,
    if(reported, avg(amt_credit_max_overdue) OVER same_length, NULL) AS ll_amt_credit_max_overdue,
    if(reported, avg(amt_credit_sum_overdue) OVER same_length, NULL) AS ll_amt_credit_sum_overdue,
    if(reported, avg(amt_credit_sum) OVER same_length, NULL) AS ll_amt_credit_sum,
    if(reported, avg(amt_credit_sum_debt) OVER same_length, NULL) AS ll_amt_credit_sum_debt,
    if(reported, avg(debt_percentage) OVER same_length, NULL) AS ll_debt_percentage,
    if(reported, avg(debt_credit_diff) OVER same_length, NULL) AS ll_debt_credit_diff,
    if(reported, avg(status_0) OVER same_length, NULL) AS ll_status_0,
    if(reported, avg(status_12345) OVER same_length, NULL) AS ll_status_12345
FROM loans
WINDOW same_length AS (PARTITION BY months_balance_size)
