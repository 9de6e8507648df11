WITH centred AS (
    SELECT sk_id_curr, amt_payment AS x, x - avg(x) OVER (PARTITION BY sk_id_curr) AS d FROM $installments_payments
)
SELECT
    sk_id_curr,
    count(x) AS amt_payment_count,
    coalesce(sum(x), 0) AS amt_payment_sum,
    avg(x) AS amt_payment_mean,
    min(x) AS amt_payment_min,
    max(x) AS amt_payment_max,
    median(x) AS amt_payment_median,
    stddev_samp(x) AS amt_payment_std,
    if(count(x) = count(*) AND min(x) < max(x), avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS amt_payment_skew,
    if(count(x) = count(*) AND min(x) < max(x), avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS amt_payment_kurt,
    if(count(x) = count(*), quantile_cont(x, 0.75) - quantile_cont(x, 0.25), NULL) AS amt_payment_iqr
FROM centred
GROUP BY sk_id_curr
