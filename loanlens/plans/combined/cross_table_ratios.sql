SELECT
    sk_id_curr,
    bureau_credit / nullif(amt_income_total, 0) AS bureau_income_credit_ratio,
    bureau_active_credit / nullif(amt_income_total, 0) AS bureau_active_credit_to_income_ratio,
    credit_min / nullif(amt_credit, 0) AS current_to_approved_credit_min_ratio,
    credit_max / nullif(amt_credit, 0) AS current_to_approved_credit_max_ratio,
    credit_mean / nullif(amt_credit, 0) AS current_to_approved_credit_mean_ratio,
    annuity_max / nullif(amt_annuity, 0) AS current_to_approved_annuity_max_ratio,
    annuity_mean / nullif(amt_annuity, 0) AS current_to_approved_annuity_mean_ratio,
    payment_min / nullif(amt_annuity, 0) AS payment_min_to_annuity_ratio,
    payment_max / nullif(amt_annuity, 0) AS payment_max_to_annuity_ratio,
    payment_mean / nullif(amt_annuity, 0) AS payment_mean_to_annuity_ratio,
    bureau_annuity / nullif(amt_annuity, 0) AS current_to_bureau_annuity_mean_ratio,
    term_max / nullif(credit_to_annuity_ratio, 0) AS cta_credit_to_annuity_max_ratio,
    term_mean / nullif(credit_to_annuity_ratio, 0) AS cta_credit_to_annuity_mean_ratio,
    days_decision_mean / nullif(days_birth, 0) AS days_decision_mean_to_birth,
    days_credit_mean / nullif(days_birth, 0) AS days_credit_mean_to_birth,
    days_decision_mean / nullif(days_employed, 0) AS days_decision_mean_to_employed,
    days_credit_mean / nullif(days_employed, 0) AS days_credit_mean_to_employed,
    hour_appr_process_start / nullif(usual_hour, 0) AS hour_appr_ratio,
    hour_appr_process_start - usual_hour AS hour_appr_difference
FROM $applications_with_history
