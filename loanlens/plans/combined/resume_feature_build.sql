SELECT
    sk_id_curr, target, credit_to_annuity_ratio, group1_income_median, bureau_sk_id_bureau_nunique,
    bureau_debt_over_credit, prev_sk_id_prev_nunique, total_repayment_ratio, pos_months_balance_size,
    pos_remaining_instalments, ins_sk_id_prev_size, last_loan_dpd_mean, cc_months_balance_min,
    cc_last_amt_balance_max
FROM $joined_stages
