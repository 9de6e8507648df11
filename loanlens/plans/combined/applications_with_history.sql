-- The valid applications with the history statistics that they are compared with.
WITH other_lenders AS (
    SELECT
        sk_id_curr,
        avg(amt_credit_sum) AS bureau_credit,
        sum(coalesce(amt_credit_sum, 0)) FILTER (credit_active = 'Active') AS bureau_active_credit,
        avg(amt_annuity) AS bureau_annuity,
        avg(days_credit) AS days_credit_mean,
        avg(days_credit) FILTER (credit_active = 'Active') AS bureau_active_days_credit_mean
    FROM $bureau
    GROUP BY sk_id_curr
), earlier AS (
    SELECT sk_id_curr, avg(hour_appr_process_start) AS usual_hour FROM previous_application GROUP BY sk_id_curr
), approved AS (
    SELECT
        sk_id_curr,
        min(amt_credit) AS credit_min,
        max(amt_credit) AS credit_max,
        avg(amt_credit) AS credit_mean,
        max(amt_annuity) AS annuity_max,
        avg(amt_annuity) AS annuity_mean,
        max(amt_credit / nullif(amt_annuity, 0)) AS term_max,
        avg(amt_credit / nullif(amt_annuity, 0)) AS term_mean,
        avg(days_decision) AS days_decision_mean,
        avg(cnt_payment) AS approved_cnt_payment_mean
    FROM $previous_application
    WHERE name_contract_status = 'Approved'
    GROUP BY sk_id_curr
), paid AS (
    SELECT
        sk_id_curr,
        min(amt_payment) AS payment_min,
        max(amt_payment) AS payment_max,
        avg(amt_payment) AS payment_mean,
        max(days_entry_payment) AS ins_days_entry_payment_max
    FROM $installments_payments
    GROUP BY sk_id_curr
)
SELECT *
FROM $all_applications
LEFT JOIN other_lenders USING (sk_id_curr)
LEFT JOIN earlier USING (sk_id_curr)
LEFT JOIN approved USING (sk_id_curr)
LEFT JOIN paid USING (sk_id_curr)
WHERE is_valid
