WITH cells AS (
    SELECT
        sk_id_prev,
        unnest(range(8)) AS column_no,
        unnest([
            name_contract_status, name_contract_type, channel_type, name_type_suite, name_yield_group,
            product_combination, name_product_type, name_client_type
        ]) AS category
    FROM previous_application
), indicators AS (
    SELECT *, row_number() OVER (ORDER BY column_no, category NULLS LAST) - 1 AS place, count(*) OVER () AS n_indicators
    FROM (SELECT column_no, category FROM cells UNION SELECT column_no, NULL FROM cells)
)
SELECT sk_id_prev, n_indicators, list(place ORDER BY place) AS hot_positions
FROM cells JOIN indicators
    ON cells.column_no = indicators.column_no AND cells.category IS NOT DISTINCT FROM indicators.category
GROUP BY sk_id_prev, n_indicators
