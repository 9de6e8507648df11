WITH loans AS (
    SELECT
        sk_id_curr,
        sk_id_prev,
        count(*) AS n_rows,
        count(*) FILTER (sk_dpd > 0) AS late_rows,
        row_number() OVER (
            PARTITION BY sk_id_curr ORDER BY max(months_balance) DESC NULLS LAST, sk_id_prev DESC
        ) AS place
    FROM pos_cash_balance
    GROUP BY sk_id_curr, sk_id_prev
)
SELECT
    sk_id_curr,
    count(*) AS n_loans,
    max(sk_id_prev) FILTER (place = 1) AS newest_loan,
    avg(late_rows) AS late_rows_mean,
    avg(late_rows / n_rows) AS late_share_mean
FROM loans
WHERE place <= 3
GROUP BY sk_id_curr
