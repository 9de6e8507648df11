SELECT * RENAME (amt_recivable AS amt_receivable)
FROM $credit_card_balance
WHERE months_balance IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sk_id_curr, sk_id_prev
    ORDER BY
        months_balance DESC NULLS LAST,
        amt_balance DESC NULLS LAST,
        amt_credit_limit_actual DESC NULLS LAST,
        amt_drawings_atm_current DESC NULLS LAST,
        amt_drawings_current DESC NULLS LAST,
        amt_drawings_pos_current DESC NULLS LAST,
        amt_inst_min_regularity DESC NULLS LAST,
        amt_payment_current DESC NULLS LAST,
        amt_payment_total_current DESC NULLS LAST,
        amt_recivable DESC NULLS LAST,
        amt_total_receivable DESC NULLS LAST,
        cnt_drawings_atm_current DESC NULLS LAST,
        cnt_drawings_current DESC NULLS LAST,
        cnt_drawings_pos_current DESC NULLS LAST,
        sk_dpd DESC NULLS LAST,
        sk_dpd_def DESC NULLS LAST
) = 1
