WITH decisions AS (
    SELECT sk_id_prev AS decided, sk_id_curr, days_decision AS d FROM $previous_application
), earlier AS (
    SELECT
        decided,
        count(*) AS prev_sk_id_prev_size,
        avg(CAST(name_contract_status IS NOT DISTINCT FROM 'Refused' AS INTEGER)) AS prev_refused_mean,
        avg(amt_annuity) AS prev_amt_annuity_mean,
        min(CAST(d AS BIGINT) - days_decision) AS prev_days_since_min,
        sum(coalesce(amt_credit, 0)) FILTER (days_decision >= d - 360) AS prev_last12m_amt_credit_sum
    FROM decisions JOIN $previous_application USING (sk_id_curr)
    WHERE days_decision < d
    GROUP BY decided
), elsewhere AS (
    SELECT
        decided,
        count(*) AS bureau_sk_id_bureau_size,
        avg(d - days_credit) AS bureau_days_since_mean,
        sum(coalesce(amt_credit_sum, 0)) AS bureau_amt_credit_sum_sum,
        max(amt_credit_sum) FILTER (days_credit >= d - 360) AS bureau_last12m_amt_credit_sum_max
    FROM decisions JOIN $bureau USING (sk_id_curr)
    WHERE days_credit < d
    GROUP BY decided
), paid AS (
    SELECT
        decided,
        count(*) AS ins_sk_id_prev_size,
        count(DISTINCT sk_id_prev) AS ins_sk_id_prev_nunique,
        sum(coalesce(amt_payment, 0)) AS ins_amt_payment_sum,
        max(dpd) AS ins_dpd_max,
        avg(dpd) AS ins_dpd_mean,
        var_samp(dpd) AS ins_dpd_var,
        nullif(count(*) FILTER (days_entry_payment >= d - 360), 0) AS ins_last12m_sk_id_prev_size,
        sum(coalesce(amt_payment, 0)) FILTER (days_entry_payment >= d - 360) AS ins_last12m_amt_payment_sum,
        max(dpd) FILTER (days_entry_payment >= d - 360) AS ins_last12m_dpd_max
    FROM decisions
    JOIN (
        SELECT *, CASE WHEN days_entry_payment < days_instalment THEN 0 ELSE days_entry_payment - days_instalment END AS dpd
        FROM $installments_payments
    ) USING (sk_id_curr)
    WHERE days_entry_payment < d
    GROUP BY decided
), loans AS (
    SELECT
        decided,
        count(*) AS pos_months_balance_size,
        max(sk_dpd) AS pos_sk_dpd_max,
        avg(sk_dpd) FILTER (30 * months_balance >= d - 360) AS pos_last12m_sk_dpd_mean
    FROM decisions JOIN $pos_cash_balance USING (sk_id_curr)
    WHERE 30 * months_balance < d
    GROUP BY decided
), cards AS (
    SELECT
        decided,
        max(amt_balance) AS cc_amt_balance_max,
        avg(limit_use) AS cc_limit_use_mean,
        max(limit_use) FILTER (30 * months_balance >= d - 360) AS cc_last12m_limit_use_max
    FROM decisions
    JOIN (SELECT *, amt_balance / nullif(amt_credit_limit_actual, 0) AS limit_use FROM $credit_card_balance) USING (sk_id_curr)
    WHERE 30 * months_balance < d
    GROUP BY decided
)
SELECT * RENAME (decided AS sk_id_prev, d AS days_decision)
FROM decisions
LEFT JOIN earlier USING (decided)
LEFT JOIN elsewhere USING (decided)
LEFT JOIN paid USING (decided)
LEFT JOIN loans USING (decided)
LEFT JOIN cards USING (decided)
