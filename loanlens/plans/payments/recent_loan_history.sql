SELECT *, max(days_instalment) OVER loan >= -540 AS within_18m
FROM $installments_payments
WINDOW loan AS (PARTITION BY sk_id_curr, sk_id_prev)
QUALIFY max(days_instalment) OVER loan >= -1080
