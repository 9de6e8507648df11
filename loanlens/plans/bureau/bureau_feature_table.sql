-- All 172 saved features of the bureau stage: each slice is filtered, grouped and joined on its own.
WITH loans AS (
    SELECT
        *,
        if(credit_active = 'Active', 1, 0) AS credit_active_active,
        if(credit_active = 'Closed', 1, 0) AS credit_active_closed,
        if(credit_active = 'Sold', 1, 0) AS credit_active_sold,
        if(credit_type = 'Consumer credit', 1, 0) AS credit_type_consumer_credit,
        if(credit_type = 'Credit card', 1, 0) AS credit_type_credit_card,
        if(credit_type = 'Mortgage', 1, 0) AS credit_type_mortgage,
        if(credit_type = 'Car loan', 1, 0) AS credit_type_car_loan,
        if(credit_type = 'Microloan', 1, 0) AS credit_type_microloan
    FROM $bureau_loans
), overall AS (
    SELECT
        sk_id_curr,
        avg(amt_annuity) AS bureau_amt_annuity_mean,
        max(amt_credit_max_overdue) AS bureau_amt_credit_max_overdue_max,
        avg(amt_credit_max_overdue) AS bureau_amt_credit_max_overdue_mean,
        max(amt_credit_sum) AS bureau_amt_credit_sum_max,
        avg(amt_credit_sum) AS bureau_amt_credit_sum_mean,
        coalesce(sum(amt_credit_sum), 0) AS bureau_amt_credit_sum_sum,
        max(amt_credit_sum_debt) AS bureau_amt_credit_sum_debt_max,
        avg(amt_credit_sum_debt) AS bureau_amt_credit_sum_debt_mean,
        coalesce(sum(amt_credit_sum_debt), 0) AS bureau_amt_credit_sum_debt_sum,
        max(amt_credit_sum_overdue) AS bureau_amt_credit_sum_overdue_max,
        avg(amt_credit_sum_overdue) AS bureau_amt_credit_sum_overdue_mean,
        coalesce(sum(amt_credit_sum_overdue), 0) AS bureau_amt_credit_sum_overdue_sum,
        avg(credit_active_active) AS bureau_credit_active_active_mean,
        avg(credit_active_closed) AS bureau_credit_active_closed_mean,
        avg(credit_active_sold) AS bureau_credit_active_sold_mean,
        avg(credit_type_car_loan) AS bureau_credit_type_car_loan_mean,
        avg(credit_type_consumer_credit) AS bureau_credit_type_consumer_credit_mean,
        avg(credit_type_credit_card) AS bureau_credit_type_credit_card_mean,
        avg(credit_type_microloan) AS bureau_credit_type_microloan_mean,
        avg(credit_type_mortgage) AS bureau_credit_type_mortgage_mean,
        min(days_credit) AS bureau_days_credit_min,
        max(days_credit) AS bureau_days_credit_max,
        avg(days_credit) AS bureau_days_credit_mean,
        min(days_credit_enddate) AS bureau_days_credit_enddate_min,
        max(days_credit_enddate) AS bureau_days_credit_enddate_max,
        avg(debt_credit_diff) AS bureau_debt_credit_diff_mean,
        coalesce(sum(debt_credit_diff), 0) AS bureau_debt_credit_diff_sum,
        avg(ll_amt_credit_sum_overdue) AS bureau_ll_amt_credit_sum_overdue_mean,
        avg(ll_debt_credit_diff) AS bureau_ll_debt_credit_diff_mean,
        avg(ll_status_12345) AS bureau_ll_status_12345_mean,
        avg(months_balance_mean) AS bureau_months_balance_mean_mean,
        var_samp(months_balance_mean) AS bureau_months_balance_mean_var,
        avg(months_balance_size) AS bureau_months_balance_size_mean,
        coalesce(sum(months_balance_size), 0)::BIGINT AS bureau_months_balance_size_sum,
        count(DISTINCT sk_id_bureau) AS bureau_sk_id_bureau_nunique,
        avg(status_0) AS bureau_status_0_mean,
        avg(status_1) AS bureau_status_1_mean,
        avg(status_12345) AS bureau_status_12345_mean,
        avg(status_c) AS bureau_status_c_mean,
        avg(status_x) AS bureau_status_x_mean
    FROM loans
    GROUP BY sk_id_curr
), active AS (
    SELECT
        sk_id_curr,
        max(amt_credit_max_overdue) AS bureau_active_amt_credit_max_overdue_max,
        avg(amt_credit_max_overdue) AS bureau_active_amt_credit_max_overdue_mean,
        max(amt_credit_sum) AS bureau_active_amt_credit_sum_max,
        coalesce(sum(amt_credit_sum), 0) AS bureau_active_amt_credit_sum_sum,
        avg(amt_credit_sum_debt) AS bureau_active_amt_credit_sum_debt_mean,
        coalesce(sum(amt_credit_sum_debt), 0) AS bureau_active_amt_credit_sum_debt_sum,
        max(amt_credit_sum_overdue) AS bureau_active_amt_credit_sum_overdue_max,
        avg(amt_credit_sum_overdue) AS bureau_active_amt_credit_sum_overdue_mean,
        avg(credit_to_annuity_ratio) AS bureau_active_credit_to_annuity_ratio_mean,
        max(days_credit) AS bureau_active_days_credit_max,
        avg(days_credit) AS bureau_active_days_credit_mean,
        min(days_credit_enddate) AS bureau_active_days_credit_enddate_min,
        max(days_credit_enddate) AS bureau_active_days_credit_enddate_max,
        min(days_credit_update) AS bureau_active_days_credit_update_min,
        avg(days_credit_update) AS bureau_active_days_credit_update_mean,
        avg(debt_credit_diff) AS bureau_active_debt_credit_diff_mean,
        avg(debt_percentage) AS bureau_active_debt_percentage_mean,
        avg(months_balance_mean) AS bureau_active_months_balance_mean_mean,
        var_samp(months_balance_mean) AS bureau_active_months_balance_mean_var,
        avg(months_balance_size) AS bureau_active_months_balance_size_mean,
        coalesce(sum(months_balance_size), 0)::BIGINT AS bureau_active_months_balance_size_sum
    FROM loans
    WHERE credit_active = 'Active'
    GROUP BY sk_id_curr
), closed AS (
    SELECT
        sk_id_curr,
        max(amt_credit_max_overdue) AS bureau_closed_amt_credit_max_overdue_max,
        avg(amt_credit_max_overdue) AS bureau_closed_amt_credit_max_overdue_mean,
        max(amt_credit_sum) AS bureau_closed_amt_credit_sum_max,
        avg(amt_credit_sum) AS bureau_closed_amt_credit_sum_mean,
        coalesce(sum(amt_credit_sum), 0) AS bureau_closed_amt_credit_sum_sum,
        max(amt_credit_sum_debt) AS bureau_closed_amt_credit_sum_debt_max,
        coalesce(sum(amt_credit_sum_debt), 0) AS bureau_closed_amt_credit_sum_debt_sum,
        avg(amt_credit_sum_overdue) AS bureau_closed_amt_credit_sum_overdue_mean,
        max(days_credit) AS bureau_closed_days_credit_max,
        var_samp(days_credit) AS bureau_closed_days_credit_var,
        max(days_credit_enddate) AS bureau_closed_days_credit_enddate_max,
        max(days_credit_update) AS bureau_closed_days_credit_update_max,
        avg(enddate_dif) AS bureau_closed_enddate_dif_mean,
        avg(status_12345) AS bureau_closed_status_12345_mean
    FROM loans
    WHERE credit_active = 'Closed'
    GROUP BY sk_id_curr
), consumer AS (
    SELECT
        sk_id_curr,
        avg(amt_credit_max_overdue) AS bureau_consumer_amt_credit_max_overdue_mean,
        max(amt_credit_max_overdue) AS bureau_consumer_amt_credit_max_overdue_max,
        avg(amt_credit_sum) AS bureau_consumer_amt_credit_sum_mean,
        max(amt_credit_sum) AS bureau_consumer_amt_credit_sum_max,
        avg(amt_credit_sum_debt) AS bureau_consumer_amt_credit_sum_debt_mean,
        max(amt_credit_sum_debt) AS bureau_consumer_amt_credit_sum_debt_max,
        avg(days_credit) AS bureau_consumer_days_credit_mean,
        max(days_credit) AS bureau_consumer_days_credit_max,
        avg(debt_credit_diff) AS bureau_consumer_debt_credit_diff_mean,
        avg(debt_percentage) AS bureau_consumer_debt_percentage_mean
    FROM loans
    WHERE credit_type = 'Consumer credit'
    GROUP BY sk_id_curr
), credit AS (
    SELECT
        sk_id_curr,
        avg(amt_credit_max_overdue) AS bureau_credit_amt_credit_max_overdue_mean,
        max(amt_credit_max_overdue) AS bureau_credit_amt_credit_max_overdue_max,
        avg(amt_credit_sum) AS bureau_credit_amt_credit_sum_mean,
        max(amt_credit_sum) AS bureau_credit_amt_credit_sum_max,
        avg(amt_credit_sum_debt) AS bureau_credit_amt_credit_sum_debt_mean,
        max(amt_credit_sum_debt) AS bureau_credit_amt_credit_sum_debt_max,
        avg(days_credit) AS bureau_credit_days_credit_mean,
        max(days_credit) AS bureau_credit_days_credit_max,
        avg(debt_credit_diff) AS bureau_credit_debt_credit_diff_mean,
        avg(debt_percentage) AS bureau_credit_debt_percentage_mean
    FROM loans
    WHERE credit_type = 'Credit card'
    GROUP BY sk_id_curr
), mortgage AS (
    SELECT
        sk_id_curr,
        avg(amt_credit_max_overdue) AS bureau_mortgage_amt_credit_max_overdue_mean,
        max(amt_credit_max_overdue) AS bureau_mortgage_amt_credit_max_overdue_max,
        avg(amt_credit_sum) AS bureau_mortgage_amt_credit_sum_mean,
        max(amt_credit_sum) AS bureau_mortgage_amt_credit_sum_max,
        avg(amt_credit_sum_debt) AS bureau_mortgage_amt_credit_sum_debt_mean,
        max(amt_credit_sum_debt) AS bureau_mortgage_amt_credit_sum_debt_max,
        avg(days_credit) AS bureau_mortgage_days_credit_mean,
        max(days_credit) AS bureau_mortgage_days_credit_max,
        avg(debt_credit_diff) AS bureau_mortgage_debt_credit_diff_mean,
        avg(debt_percentage) AS bureau_mortgage_debt_percentage_mean
    FROM loans
    WHERE credit_type = 'Mortgage'
    GROUP BY sk_id_curr
), car AS (
    SELECT
        sk_id_curr,
        avg(amt_credit_max_overdue) AS bureau_car_amt_credit_max_overdue_mean,
        max(amt_credit_max_overdue) AS bureau_car_amt_credit_max_overdue_max,
        avg(amt_credit_sum) AS bureau_car_amt_credit_sum_mean,
        max(amt_credit_sum) AS bureau_car_amt_credit_sum_max,
        avg(amt_credit_sum_debt) AS bureau_car_amt_credit_sum_debt_mean,
        max(amt_credit_sum_debt) AS bureau_car_amt_credit_sum_debt_max,
        avg(days_credit) AS bureau_car_days_credit_mean,
        max(days_credit) AS bureau_car_days_credit_max,
        avg(debt_credit_diff) AS bureau_car_debt_credit_diff_mean,
        avg(debt_percentage) AS bureau_car_debt_percentage_mean
    FROM loans
    WHERE credit_type = 'Car loan'
    GROUP BY sk_id_curr
), microloan AS (
    SELECT
        sk_id_curr,
        avg(amt_credit_max_overdue) AS bureau_microloan_amt_credit_max_overdue_mean,
        max(amt_credit_max_overdue) AS bureau_microloan_amt_credit_max_overdue_max,
        avg(amt_credit_sum) AS bureau_microloan_amt_credit_sum_mean,
        max(amt_credit_sum) AS bureau_microloan_amt_credit_sum_max,
        avg(amt_credit_sum_debt) AS bureau_microloan_amt_credit_sum_debt_mean,
        max(amt_credit_sum_debt) AS bureau_microloan_amt_credit_sum_debt_max,
        avg(days_credit) AS bureau_microloan_days_credit_mean,
        max(days_credit) AS bureau_microloan_days_credit_max,
        avg(debt_credit_diff) AS bureau_microloan_debt_credit_diff_mean,
        avg(debt_percentage) AS bureau_microloan_debt_percentage_mean
    FROM loans
    WHERE credit_type = 'Microloan'
    GROUP BY sk_id_curr
), last6m AS (
    SELECT
        sk_id_curr,
        max(amt_credit_max_overdue) AS bureau_last6m_amt_credit_max_overdue_max,
        avg(amt_credit_max_overdue) AS bureau_last6m_amt_credit_max_overdue_mean,
        max(amt_credit_sum) AS bureau_last6m_amt_credit_sum_max,
        coalesce(sum(amt_credit_sum), 0) AS bureau_last6m_amt_credit_sum_sum,
        avg(amt_credit_sum_debt) AS bureau_last6m_amt_credit_sum_debt_mean,
        coalesce(sum(amt_credit_sum_debt), 0) AS bureau_last6m_amt_credit_sum_debt_sum,
        avg(amt_credit_sum_overdue) AS bureau_last6m_amt_credit_sum_overdue_mean,
        avg(debt_credit_diff) AS bureau_last6m_debt_credit_diff_mean,
        avg(debt_percentage) AS bureau_last6m_debt_percentage_mean,
        avg(status_0) AS bureau_last6m_status_0_mean,
        avg(status_12345) AS bureau_last6m_status_12345_mean
    FROM loans
    WHERE days_credit >= -180
    GROUP BY sk_id_curr
), last12m AS (
    SELECT
        sk_id_curr,
        max(amt_credit_max_overdue) AS bureau_last12m_amt_credit_max_overdue_max,
        avg(amt_credit_max_overdue) AS bureau_last12m_amt_credit_max_overdue_mean,
        max(amt_credit_sum) AS bureau_last12m_amt_credit_sum_max,
        coalesce(sum(amt_credit_sum), 0) AS bureau_last12m_amt_credit_sum_sum,
        avg(amt_credit_sum_debt) AS bureau_last12m_amt_credit_sum_debt_mean,
        coalesce(sum(amt_credit_sum_debt), 0) AS bureau_last12m_amt_credit_sum_debt_sum,
        avg(amt_credit_sum_overdue) AS bureau_last12m_amt_credit_sum_overdue_mean,
        avg(debt_credit_diff) AS bureau_last12m_debt_credit_diff_mean,
        avg(debt_percentage) AS bureau_last12m_debt_percentage_mean,
        avg(status_0) AS bureau_last12m_status_0_mean,
        avg(status_12345) AS bureau_last12m_status_12345_mean
    FROM loans
    WHERE days_credit >= -360
    GROUP BY sk_id_curr
), last24m AS (
    SELECT
        sk_id_curr,
        max(amt_credit_max_overdue) AS bureau_last24m_amt_credit_max_overdue_max,
        avg(amt_credit_max_overdue) AS bureau_last24m_amt_credit_max_overdue_mean,
        max(amt_credit_sum) AS bureau_last24m_amt_credit_sum_max,
        coalesce(sum(amt_credit_sum), 0) AS bureau_last24m_amt_credit_sum_sum,
        avg(amt_credit_sum_debt) AS bureau_last24m_amt_credit_sum_debt_mean,
        coalesce(sum(amt_credit_sum_debt), 0) AS bureau_last24m_amt_credit_sum_debt_sum,
        avg(amt_credit_sum_overdue) AS bureau_last24m_amt_credit_sum_overdue_mean,
        avg(debt_credit_diff) AS bureau_last24m_debt_credit_diff_mean,
        avg(debt_percentage) AS bureau_last24m_debt_percentage_mean,
        avg(status_0) AS bureau_last24m_status_0_mean,
        avg(status_12345) AS bureau_last24m_status_12345_mean
    FROM loans
    WHERE days_credit >= -720
    GROUP BY sk_id_curr
), last36m AS (
    SELECT
        sk_id_curr,
        max(amt_credit_max_overdue) AS bureau_last36m_amt_credit_max_overdue_max,
        avg(amt_credit_max_overdue) AS bureau_last36m_amt_credit_max_overdue_mean,
        max(amt_credit_sum) AS bureau_last36m_amt_credit_sum_max,
        coalesce(sum(amt_credit_sum), 0) AS bureau_last36m_amt_credit_sum_sum,
        avg(amt_credit_sum_debt) AS bureau_last36m_amt_credit_sum_debt_mean,
        coalesce(sum(amt_credit_sum_debt), 0) AS bureau_last36m_amt_credit_sum_debt_sum,
        avg(amt_credit_sum_overdue) AS bureau_last36m_amt_credit_sum_overdue_mean,
        avg(debt_credit_diff) AS bureau_last36m_debt_credit_diff_mean,
        avg(debt_percentage) AS bureau_last36m_debt_percentage_mean,
        avg(status_0) AS bureau_last36m_status_0_mean,
        avg(status_12345) AS bureau_last36m_status_12345_mean
    FROM loans
    WHERE days_credit >= -1080
    GROUP BY sk_id_curr
), newest AS (
    SELECT
        sk_id_curr,
        last(amt_credit_max_overdue ORDER BY days_credit NULLS LAST, sk_id_bureau) AS amt_credit_max_overdue
    FROM loans
    WHERE amt_credit_max_overdue IS NOT NULL
    GROUP BY sk_id_curr
)
SELECT
    *,
    bureau_amt_credit_sum_debt_sum / nullif(bureau_amt_credit_sum_sum, 0) AS bureau_debt_over_credit,
    bureau_active_amt_credit_sum_debt_sum / nullif(bureau_active_amt_credit_sum_sum, 0)
        AS bureau_active_debt_over_credit
FROM overall
LEFT JOIN active USING (sk_id_curr)
LEFT JOIN closed USING (sk_id_curr)
LEFT JOIN consumer USING (sk_id_curr)
LEFT JOIN credit USING (sk_id_curr)
LEFT JOIN mortgage USING (sk_id_curr)
LEFT JOIN car USING (sk_id_curr)
LEFT JOIN microloan USING (sk_id_curr)
LEFT JOIN last6m USING (sk_id_curr)
LEFT JOIN last12m USING (sk_id_curr)
LEFT JOIN last24m USING (sk_id_curr)
LEFT JOIN last36m USING (sk_id_curr)
LEFT JOIN newest USING (sk_id_curr)
