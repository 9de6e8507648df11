WITH dated AS (
    SELECT *, o_custkey AS c_custkey, CAST(o_orderdate AS DATE) - DATE '2001-08-02' AS days FROM $orders
), overall AS (
    SELECT
        c_custkey,
        count(*) AS ord_o_orderkey_size,
        count(DISTINCT o_orderpriority) AS ord_o_orderpriority_nunique,
        min(days) AS ord_days_min,
        max(days) AS ord_days_max,
        coalesce(sum(o_totalprice), 0) AS ord_o_totalprice_sum,
        avg(o_totalprice) AS ord_o_totalprice_mean,
        max(o_totalprice) AS ord_o_totalprice_max,
        var_samp(o_totalprice) AS ord_o_totalprice_var
    FROM dated
    GROUP BY c_custkey
), still_open AS (
    SELECT
        c_custkey,
        count(*) AS open_o_orderkey_size,
        coalesce(sum(o_totalprice), 0) AS open_o_totalprice_sum,
        avg(o_totalprice) AS open_o_totalprice_mean
    FROM dated
    WHERE o_orderstatus = 'O'
    GROUP BY c_custkey
), last12m AS (
    SELECT
        c_custkey,
        count(*) AS last12m_o_orderkey_size,
        coalesce(sum(o_totalprice), 0) AS last12m_o_totalprice_sum,
        avg(o_totalprice) AS last12m_o_totalprice_mean
    FROM dated
    WHERE days >= -360
    GROUP BY c_custkey
)
SELECT *, open_o_totalprice_sum / nullif(ord_o_totalprice_sum, 0) AS open_value_ratio
FROM (SELECT c_custkey FROM customer)
LEFT JOIN overall USING (c_custkey)
LEFT JOIN still_open USING (c_custkey)
LEFT JOIN last12m USING (c_custkey)
