-- All 100 saved features of the payment stage: each slice is filtered, grouped and joined on its own.
WITH payments AS (
    SELECT
        *,
        if(dbd > 0, 1, 0) AS late_payment,
        if(late_payment = 1, amt_payment / nullif(amt_instalment, 0), 0) AS late_payment_ratio,
        if(late_payment_ratio > 0.05, 1, 0) AS significant_late_payment,
        max(days_instalment) OVER (PARTITION BY sk_id_curr, sk_id_prev) AS last_due,
        row_number() OVER newest_first AS place,
        first_value(sk_id_prev) OVER newest_first AS latest_loan
    FROM $payment_row_features
    WINDOW newest_first AS (
        PARTITION BY sk_id_curr
        ORDER BY days_instalment DESC NULLS LAST, sk_id_prev DESC, num_instalment_number DESC NULLS LAST,
            days_entry_payment DESC NULLS LAST, amt_payment DESC NULLS LAST, amt_instalment DESC NULLS LAST
    )
), overall AS (
    SELECT
        sk_id_curr,
        min(amt_instalment) AS ins_amt_instalment_min,
        max(amt_instalment) AS ins_amt_instalment_max,
        avg(amt_instalment) AS ins_amt_instalment_mean,
        coalesce(sum(amt_instalment), 0) AS ins_amt_instalment_sum,
        min(amt_payment) AS ins_amt_payment_min,
        max(amt_payment) AS ins_amt_payment_max,
        avg(amt_payment) AS ins_amt_payment_mean,
        coalesce(sum(amt_payment), 0) AS ins_amt_payment_sum,
        min(days_entry_payment) AS ins_days_entry_payment_min,
        max(days_entry_payment) AS ins_days_entry_payment_max,
        avg(days_entry_payment) AS ins_days_entry_payment_mean,
        max(dbd) AS ins_dbd_max,
        avg(dbd) AS ins_dbd_mean,
        var_samp(dbd) AS ins_dbd_var,
        max(dpd) AS ins_dpd_max,
        avg(dpd) AS ins_dpd_mean,
        var_samp(dpd) AS ins_dpd_var,
        avg(dpd_15) AS ins_dpd_15_mean,
        avg(dpd_7) AS ins_dpd_7_mean,
        avg(late_payment) AS ins_late_payment_mean,
        coalesce(sum(late_payment), 0)::BIGINT AS ins_late_payment_sum,
        avg(late_payment_ratio) AS ins_late_payment_ratio_mean,
        avg(paid_over) AS ins_paid_over_mean,
        avg(payment_difference) AS ins_payment_difference_mean,
        avg(payment_ratio) AS ins_payment_ratio_mean,
        avg(significant_late_payment) AS ins_significant_late_payment_mean,
        coalesce(sum(significant_late_payment), 0)::BIGINT AS ins_significant_late_payment_sum,
        count(*) AS ins_sk_id_prev_size,
        count(DISTINCT sk_id_prev) AS ins_sk_id_prev_nunique
    FROM payments
    GROUP BY sk_id_curr
), last18m AS (
    SELECT
        sk_id_curr,
        min(amt_instalment) AS ins_18m_amt_instalment_min,
        max(amt_instalment) AS ins_18m_amt_instalment_max,
        avg(amt_instalment) AS ins_18m_amt_instalment_mean,
        coalesce(sum(amt_instalment), 0) AS ins_18m_amt_instalment_sum,
        min(amt_payment) AS ins_18m_amt_payment_min,
        max(amt_payment) AS ins_18m_amt_payment_max,
        avg(amt_payment) AS ins_18m_amt_payment_mean,
        coalesce(sum(amt_payment), 0) AS ins_18m_amt_payment_sum,
        min(days_entry_payment) AS ins_18m_days_entry_payment_min,
        max(days_entry_payment) AS ins_18m_days_entry_payment_max,
        avg(days_entry_payment) AS ins_18m_days_entry_payment_mean,
        max(dbd) AS ins_18m_dbd_max,
        avg(dbd) AS ins_18m_dbd_mean,
        var_samp(dbd) AS ins_18m_dbd_var,
        max(dpd) AS ins_18m_dpd_max,
        avg(dpd) AS ins_18m_dpd_mean,
        var_samp(dpd) AS ins_18m_dpd_var,
        avg(dpd_15) AS ins_18m_dpd_15_mean,
        avg(dpd_7) AS ins_18m_dpd_7_mean,
        avg(late_payment) AS ins_18m_late_payment_mean,
        avg(late_payment_ratio) AS ins_18m_late_payment_ratio_mean,
        avg(payment_difference) AS ins_18m_payment_difference_mean,
        avg(payment_ratio) AS ins_18m_payment_ratio_mean,
        avg(significant_late_payment) AS ins_18m_significant_late_payment_mean,
        count(*) AS ins_18m_sk_id_prev_size
    FROM payments
    WHERE last_due >= -540
    GROUP BY sk_id_curr
), last36m AS (
    SELECT
        sk_id_curr,
        min(amt_instalment) AS ins_36m_amt_instalment_min,
        max(amt_instalment) AS ins_36m_amt_instalment_max,
        avg(amt_instalment) AS ins_36m_amt_instalment_mean,
        coalesce(sum(amt_instalment), 0) AS ins_36m_amt_instalment_sum,
        min(amt_payment) AS ins_36m_amt_payment_min,
        max(amt_payment) AS ins_36m_amt_payment_max,
        avg(amt_payment) AS ins_36m_amt_payment_mean,
        coalesce(sum(amt_payment), 0) AS ins_36m_amt_payment_sum,
        min(days_entry_payment) AS ins_36m_days_entry_payment_min,
        max(days_entry_payment) AS ins_36m_days_entry_payment_max,
        avg(days_entry_payment) AS ins_36m_days_entry_payment_mean,
        max(dbd) AS ins_36m_dbd_max,
        avg(dbd) AS ins_36m_dbd_mean,
        var_samp(dbd) AS ins_36m_dbd_var,
        max(dpd) AS ins_36m_dpd_max,
        avg(dpd) AS ins_36m_dpd_mean,
        var_samp(dpd) AS ins_36m_dpd_var,
        avg(dpd_15) AS ins_36m_dpd_15_mean,
        avg(dpd_7) AS ins_36m_dpd_7_mean,
        avg(late_payment) AS ins_36m_late_payment_mean,
        avg(late_payment_ratio) AS ins_36m_late_payment_ratio_mean,
        avg(payment_difference) AS ins_36m_payment_difference_mean,
        avg(payment_ratio) AS ins_36m_payment_ratio_mean,
        avg(significant_late_payment) AS ins_36m_significant_late_payment_mean,
        count(*) AS ins_36m_sk_id_prev_size
    FROM payments
    WHERE last_due >= -1080
    GROUP BY sk_id_curr
), newest12 AS (
    SELECT
        sk_id_curr,
        CASE WHEN count(dpd) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(dpd, place) END AS trend_12_dpd,
        CASE WHEN count(paid_over_amount) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(paid_over_amount, place) END AS trend_12_paid_over_amount
    FROM payments
    WHERE place <= 12
    GROUP BY sk_id_curr
), newest24 AS (
    SELECT
        sk_id_curr,
        CASE WHEN count(dpd) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(dpd, place) END AS trend_24_dpd,
        CASE WHEN count(paid_over_amount) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(paid_over_amount, place) END AS trend_24_paid_over_amount
    FROM payments
    WHERE place <= 24
    GROUP BY sk_id_curr
), newest60 AS (
    SELECT
        sk_id_curr,
        CASE WHEN count(dpd) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(dpd, place) END AS trend_60_dpd,
        CASE WHEN count(paid_over_amount) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(paid_over_amount, place) END AS trend_60_paid_over_amount
    FROM payments
    WHERE place <= 60
    GROUP BY sk_id_curr
), newest120 AS (
    SELECT
        sk_id_curr,
        CASE WHEN count(dpd) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(dpd, place) END AS trend_120_dpd,
        CASE WHEN count(paid_over_amount) < count(*) THEN NULL WHEN count(*) = 1 THEN 0
            ELSE regr_slope(paid_over_amount, place) END AS trend_120_paid_over_amount
    FROM payments
    WHERE place <= 120
    GROUP BY sk_id_curr
), last_loan AS (
    SELECT
        sk_id_curr,
        coalesce(sum(dpd), 0) AS last_loan_dpd_sum,
        avg(dpd) AS last_loan_dpd_mean,
        max(dpd) AS last_loan_dpd_max,
        stddev_samp(dpd) AS last_loan_dpd_std,
        count(late_payment) AS last_loan_late_payment_count,
        avg(late_payment) AS last_loan_late_payment_mean,
        coalesce(sum(paid_over_amount), 0) AS last_loan_paid_over_amount_sum,
        avg(paid_over_amount) AS last_loan_paid_over_amount_mean,
        max(paid_over_amount) AS last_loan_paid_over_amount_max,
        min(paid_over_amount) AS last_loan_paid_over_amount_min,
        stddev_samp(paid_over_amount) AS last_loan_paid_over_amount_std,
        count(paid_over) AS last_loan_paid_over_count,
        avg(paid_over) AS last_loan_paid_over_mean
    FROM payments
    WHERE sk_id_prev = latest_loan
    GROUP BY sk_id_curr
)
SELECT *
FROM overall
LEFT JOIN last18m USING (sk_id_curr)
LEFT JOIN last36m USING (sk_id_curr)
LEFT JOIN newest12 USING (sk_id_curr)
LEFT JOIN newest24 USING (sk_id_curr)
LEFT JOIN newest60 USING (sk_id_curr)
LEFT JOIN newest120 USING (sk_id_curr)
LEFT JOIN last_loan USING (sk_id_curr)
