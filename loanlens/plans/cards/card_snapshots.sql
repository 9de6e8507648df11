SELECT
    *,
    amt_balance / nullif(amt_credit_limit_actual, 0) AS limit_use,
    amt_payment_current / nullif(amt_inst_min_regularity, 0) AS payment_div_min,
    if(sk_dpd > 0, 1, 0) AS late_payment,
    max(months_balance) OVER (PARTITION BY sk_id_curr, sk_id_prev) AS last_month
FROM $credit_card_balance
