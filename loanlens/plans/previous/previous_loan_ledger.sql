WITH ins AS (
    SELECT
        sk_id_prev,
        count(*) AS ins_amt_payment_size,
        count(amt_payment) AS ins_amt_payment_count,
        count(DISTINCT num_instalment_number) AS ins_num_instalment_number_nunique,
        coalesce(sum(amt_payment), 0) AS ins_amt_payment_sum,
        max(dpd) AS ins_dpd_max,
        avg(dpd) AS ins_dpd_mean
    FROM $payment_row_features
    GROUP BY sk_id_prev
), pos AS (
    SELECT
        sk_id_prev,
        count(*) AS pos_months_balance_size,
        max(months_balance) AS pos_months_balance_max,
        max(sk_dpd) AS pos_sk_dpd_max,
        coalesce(sum(sk_dpd), 0)::BIGINT AS pos_sk_dpd_sum
    FROM pos_cash_balance
    GROUP BY sk_id_prev
), cc AS (
    SELECT
        sk_id_prev,
        count(*) AS cc_months_balance_size,
        max(sk_dpd) AS cc_sk_dpd_max,
        max(amt_balance) AS cc_amt_balance_max,
        avg(limit_use) AS cc_limit_use_mean,
        coalesce(sum(amt_drawings_current), 0) AS cc_amt_drawings_current_sum
    FROM $card_snapshots
    GROUP BY sk_id_prev
)
SELECT *
FROM (SELECT sk_id_prev, sk_id_curr FROM previous_application)
LEFT JOIN ins USING (sk_id_prev)
LEFT JOIN pos USING (sk_id_prev)
LEFT JOIN cc USING (sk_id_prev)
