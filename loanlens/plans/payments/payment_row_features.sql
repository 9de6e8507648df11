SELECT
    *,
    if(num_instalment_number IS NULL, NULL, coalesce(sum(amt_payment) OVER instalment, 0)) AS amt_payment_grouped,
    amt_instalment - amt_payment_grouped AS payment_difference,
    amt_instalment / nullif(amt_payment_grouped, 0) AS payment_ratio,
    amt_payment - amt_instalment AS paid_over_amount,
    if(days_entry_payment < days_instalment, 0, days_entry_payment - days_instalment) AS dpd,
    if(days_entry_payment > days_instalment, 0, days_instalment - days_entry_payment) AS dbd,
    if(paid_over_amount > 0, 1, 0) AS paid_over,
    if(dpd > 7, 1, 0) AS dpd_7,
    if(dpd > 15, 1, 0) AS dpd_15
FROM $installments_payments
WINDOW instalment AS (PARTITION BY sk_id_curr, sk_id_prev, num_instalment_number)
