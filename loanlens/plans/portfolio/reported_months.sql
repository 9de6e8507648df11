SELECT product, sk_id_prev, CAST(months_balance AS BIGINT) AS month, max(sk_dpd) AS dpd
FROM (
    SELECT 'loan' AS product, sk_id_prev, months_balance, sk_dpd FROM pos_cash_balance
    UNION ALL
    SELECT 'card', sk_id_prev, months_balance, sk_dpd FROM credit_card_balance
)
WHERE months_balance IS NOT NULL AND sk_dpd IS NOT NULL
GROUP BY ALL
