SELECT
    sk_id_curr, target, code_gender, amt_income_total, days_employed, occupation_type, organization_type,
    ext_source_2, new_doc_kurt, ext_sources_mean, credit_to_annuity_ratio, group1_income_median,
    group2_ext_sources_std, bureau_ll_debt_credit_diff_mean, bureau_sk_id_bureau_nunique, bureau_status_12345_mean,
    bureau_active_amt_credit_sum_sum, bureau_consumer_amt_credit_sum_mean, bureau_last12m_amt_credit_sum_sum,
    amt_credit_max_overdue, bureau_debt_over_credit, prev_days_termination_max, prev_sk_id_prev_nunique,
    prev_active_remaining_debt_sum, total_repayment_ratio, approved_cnt_payment_mean, refused_days_decision_max,
    prev_cash_simple_interests_var, prev_last12m_amt_credit_sum, pos_late_payment_mean, pos_months_balance_size,
    pos_sk_id_prev_nunique, pos_completed_before_mean, pos_remaining_instalments, late_payment_sum,
    ins_amt_payment_sum, ins_dpd_mean, ins_payment_ratio_mean, ins_sk_id_prev_size, ins_18m_sk_id_prev_size,
    ins_36m_dpd_mean, trend_12_dpd, last_loan_dpd_mean, cc_late_payment_sum, cc_limit_use_mean,
    cc_months_balance_min, cc_last_amt_balance_max, cc_12m_limit_use_max, bureau_income_credit_ratio,
    current_to_approved_credit_mean_ratio, payment_mean_to_annuity_ratio, cta_credit_to_annuity_max_ratio,
    days_credit_mean_to_employed, hour_appr_difference, ctar_bureau_active_days_credit_mean_mean,
    ctar_approved_cnt_payment_mean_median, ctar_ins_days_entry_payment_max_std, ctar_ext_sources_mean_median,
    ctar_days_birth_std
FROM $all_features
