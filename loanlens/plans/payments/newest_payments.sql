SELECT
    *,
    row_number() OVER (
        PARTITION BY sk_id_curr
        ORDER BY days_instalment DESC NULLS LAST, sk_id_prev DESC, num_instalment_number DESC NULLS LAST,
            days_entry_payment DESC NULLS LAST, amt_payment DESC NULLS LAST, amt_instalment DESC NULLS LAST
    ) AS recency
FROM $installments_payments
QUALIFY recency <= 12
