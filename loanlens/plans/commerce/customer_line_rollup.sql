WITH per_order AS (
    SELECT
        l_orderkey AS o_orderkey,
        count(*) AS n_lines,
        avg(l_quantity) AS quantity,
        count(*) FILTER (l_returnflag = 'R') AS n_returned
    FROM $lineitem
    GROUP BY l_orderkey
), per_customer AS (
    SELECT
        o_custkey AS c_custkey,
        count(*) AS n_orders,
        coalesce(sum(n_lines), 0)::BIGINT AS line_count_sum,
        avg(quantity) AS quantity_mean_mean,
        avg(n_returned / n_lines) AS returned_share_mean,
        sum(coalesce(o_totalprice, 0)) FILTER (n_returned > 0) AS returned_o_totalprice_sum
    FROM $orders LEFT JOIN per_order USING (o_orderkey)
    GROUP BY o_custkey
)
SELECT * FROM (SELECT c_custkey FROM customer) LEFT JOIN per_customer USING (c_custkey)
