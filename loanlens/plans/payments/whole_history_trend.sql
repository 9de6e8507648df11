WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY sk_id_curr ORDER BY days_instalment, days_entry_payment) AS place
    FROM $payment_row_features
    WHERE dpd IS NOT NULL
)
SELECT
    sk_id_curr,
    count(*) AS n_rows,
    if(n_rows = 1, 0, regr_slope(dpd, place)) AS dpd_trend,
    if(n_rows = 1, 0, regr_slope(dbd, place)) AS dbd_trend
FROM placed
GROUP BY sk_id_curr
