WITH late AS (
    SELECT
        sk_id_curr,
        min(application_credit_diff) AS prev_late_application_credit_diff_min,
        min(days_decision) AS prev_late_days_decision_min,
        max(days_decision) AS prev_late_days_decision_max,
        avg(days_decision) AS prev_late_days_decision_mean,
        min(days_last_due_1st_version) AS prev_late_days_last_due_1st_version_min,
        max(days_last_due_1st_version) AS prev_late_days_last_due_1st_version_max,
        avg(days_last_due_1st_version) AS prev_late_days_last_due_1st_version_mean,
        avg(name_contract_type_cash_loans) AS prev_late_name_contract_type_cash_loans_mean,
        avg(name_contract_type_consumer_loans) AS prev_late_name_contract_type_consumer_loans_mean,
        avg(name_contract_type_revolving_loans) AS prev_late_name_contract_type_revolving_loans_mean
    FROM $previous_loans_with_known_dates
    WHERE sk_id_prev IN (SELECT sk_id_prev FROM $installments_payments WHERE days_entry_payment > days_instalment)
    GROUP BY sk_id_curr
)
SELECT * FROM (SELECT DISTINCT sk_id_curr FROM previous_application) LEFT JOIN late USING (sk_id_curr)
