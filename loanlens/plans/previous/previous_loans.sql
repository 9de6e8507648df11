-- Every earlier application with its terms and repayments; the dates keep their placeholder.
WITH paid AS (
    SELECT sk_id_prev, coalesce(sum(amt_instalment), 0) AS amt_instalment, coalesce(sum(amt_payment), 0) AS amt_payment
    FROM $installments_payments
    GROUP BY sk_id_prev
)
SELECT
    *,
    amt_application - amt_credit AS application_credit_diff,
    amt_application / nullif(amt_credit, 0) AS application_credit_ratio,
    amt_credit / nullif(amt_annuity, 0) AS credit_to_annuity_ratio,
    amt_down_payment / nullif(amt_credit, 0) AS down_payment_to_credit,
    (amt_annuity * cnt_payment / nullif(amt_credit, 0) - 1) / nullif(cnt_payment, 0) AS simple_interests,
    days_last_due_1st_version - days_last_due AS days_last_due_diff,
    amt_instalment - amt_payment AS instalment_payment_diff,
    amt_credit - amt_payment AS remaining_debt,
    amt_payment / nullif(amt_credit, 0) AS repayment_ratio,
    name_contract_status = 'Approved' AND days_last_due = 365243 AS is_running,
    if(name_contract_type = 'Cash loans', 1, 0) AS name_contract_type_cash_loans,
    if(name_contract_type = 'Consumer loans', 1, 0) AS name_contract_type_consumer_loans,
    if(name_contract_type = 'Revolving loans', 1, 0) AS name_contract_type_revolving_loans
FROM $previous_application LEFT JOIN paid USING (sk_id_prev)
