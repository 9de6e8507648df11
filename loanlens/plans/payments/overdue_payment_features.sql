WITH payments AS (
    SELECT
        *,
        if(days_entry_payment > days_instalment, 1, 0) AS late_payment,
        if(late_payment = 1, amt_payment / nullif(amt_instalment, 0), 0) AS late_payment_ratio,
        if(late_payment_ratio > 0.05, 1, 0) AS significant_late_payment,
        max(days_instalment) OVER (PARTITION BY sk_id_curr, sk_id_prev) AS last_due
    FROM $installments_payments
), overall AS (
    SELECT
        sk_id_curr,
        avg(late_payment) AS ins_late_payment_mean,
        coalesce(sum(late_payment), 0)::BIGINT AS ins_late_payment_sum,
        avg(late_payment_ratio) AS ins_late_payment_ratio_mean,
        avg(significant_late_payment) AS ins_significant_late_payment_mean,
        coalesce(sum(significant_late_payment), 0)::BIGINT AS ins_significant_late_payment_sum
    FROM payments
    GROUP BY sk_id_curr
), last18m AS (
    SELECT
        sk_id_curr,
        avg(late_payment) AS ins_18m_late_payment_mean,
        avg(late_payment_ratio) AS ins_18m_late_payment_ratio_mean,
        avg(significant_late_payment) AS ins_18m_significant_late_payment_mean
    FROM payments
    WHERE last_due >= -540
    GROUP BY sk_id_curr
), last36m AS (
    SELECT
        sk_id_curr,
        avg(late_payment) AS ins_36m_late_payment_mean,
        avg(late_payment_ratio) AS ins_36m_late_payment_ratio_mean,
        avg(significant_late_payment) AS ins_36m_significant_late_payment_mean
    FROM payments
    WHERE last_due >= -1080
    GROUP BY sk_id_curr
)
SELECT *
FROM overall
LEFT JOIN last18m USING (sk_id_curr)
LEFT JOIN last36m USING (sk_id_curr)
