WITH actions AS (
    SELECT
        sk_id_curr,
        CASE count(*) FILTER (days_entry_payment >= -30)
            WHEN 0 THEN 'untouched'
            WHEN count(*) THEN 'inserted'
            ELSE 'updated'
        END AS merge_action
    FROM $installments_payments
    GROUP BY sk_id_curr
)
SELECT * FROM actions JOIN $installment_features USING (sk_id_curr)
