SELECT
    sk_id_bureau,
    count(*) FILTER (status = '0') / count(*) AS status_0,
    count(*) FILTER (status = '1') / count(*) AS status_1,
    count(*) FILTER (status = '2') / count(*) AS status_2,
    count(*) FILTER (status = '3') / count(*) AS status_3,
    count(*) FILTER (status = '4') / count(*) AS status_4,
    count(*) FILTER (status = '5') / count(*) AS status_5,
    count(*) FILTER (status = 'C') / count(*) AS status_c,
    count(*) FILTER (status = 'X') / count(*) AS status_x,
    min(months_balance) AS months_balance_min,
    max(months_balance) AS months_balance_max,
    avg(months_balance) AS months_balance_mean,
    count(*) AS months_balance_size
FROM bureau_balance
GROUP BY sk_id_bureau
