SELECT
    sk_id_bureau, months_balance_size, ll_amt_credit_max_overdue, ll_amt_credit_sum_overdue, ll_amt_credit_sum,
    ll_amt_credit_sum_debt, ll_debt_percentage, ll_debt_credit_diff, ll_status_0, ll_status_12345
FROM $bureau_loans
