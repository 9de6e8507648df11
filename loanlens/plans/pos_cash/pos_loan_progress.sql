WITH placed AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY sk_id_curr, sk_id_prev
            ORDER BY months_balance NULLS LAST, cnt_instalment NULLS LAST, cnt_instalment_future NULLS LAST
        ) AS place
    FROM $pos_cash_balance
)
SELECT
    sk_id_curr,
    sk_id_prev,
    count(*) AS n_rows,
    arg_min(cnt_instalment, place) FILTER (cnt_instalment IS NOT NULL) AS first_term,
    arg_max(cnt_instalment, place) FILTER (cnt_instalment IS NOT NULL) AS last_term,
    first_term - last_term AS term_change,
    arg_max(cnt_instalment_future, place) FILTER (cnt_instalment_future IS NOT NULL) AS remaining_instalments,
    remaining_instalments / nullif(last_term, 0) AS remaining_ratio,
    count(*) FILTER (name_contract_status = 'Completed') / n_rows AS completed_share,
    if(completed_share > 0 AND term_change > 0, 1, 0) AS completed_early
FROM placed
GROUP BY sk_id_curr, sk_id_prev
