WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY sk_id_curr) AS n_applications FROM previous_application
)
SELECT sk_id_curr, column_name, category, count(*) AS n_rows, count(*) / max(n_applications) AS share
FROM counted UNPIVOT (category FOR column_name IN (
    name_contract_status, name_contract_type, channel_type, name_type_suite, name_yield_group, product_combination,
    name_product_type, name_client_type
))
GROUP BY sk_id_curr, column_name, category
