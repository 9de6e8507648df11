WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY sk_id_curr, sk_id_prev ORDER BY months_balance, amt_balance) AS place
    FROM $credit_card_balance
    WHERE months_balance IS NOT NULL AND amt_balance IS NOT NULL
)
SELECT
    sk_id_curr,
    sk_id_prev,
    count(place) AS n_months,
    median(amt_balance) AS balance_median,
    arg_min(amt_balance, place) - arg_max(amt_balance, place) AS balance_change,
    if(n_months = 1, 0, regr_slope(amt_balance, place)) AS balance_trend
FROM (SELECT DISTINCT sk_id_curr, sk_id_prev FROM credit_card_balance) LEFT JOIN placed USING (sk_id_curr, sk_id_prev)
GROUP BY sk_id_curr, sk_id_prev
