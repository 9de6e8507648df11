SELECT
    sk_id_prev, sk_id_curr, amt_instalment, amt_payment, instalment_payment_diff, remaining_debt, repayment_ratio,
    simple_interests
FROM $previous_loans
WHERE is_running
