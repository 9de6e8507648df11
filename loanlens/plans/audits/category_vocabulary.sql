WITH cells (table_name, column_name, category) AS (
    SELECT 'bureau', 'credit_active', credit_active FROM bureau
    UNION ALL SELECT 'bureau', 'credit_type', credit_type FROM bureau
    UNION ALL SELECT 'bureau_balance', 'status', status FROM bureau_balance
    UNION ALL SELECT 'previous_application', 'name_contract_status', name_contract_status FROM previous_application
    UNION ALL SELECT 'previous_application', 'name_contract_type', name_contract_type FROM previous_application
    UNION ALL SELECT 'previous_application', 'channel_type', channel_type FROM previous_application
    UNION ALL SELECT 'previous_application', 'name_type_suite', name_type_suite FROM previous_application
    UNION ALL SELECT 'previous_application', 'name_yield_group', name_yield_group FROM previous_application
    UNION ALL SELECT 'previous_application', 'product_combination', product_combination FROM previous_application
    UNION ALL SELECT 'previous_application', 'name_product_type', name_product_type FROM previous_application
    UNION ALL SELECT 'previous_application', 'name_client_type', name_client_type FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', 'name_contract_status', name_contract_status FROM pos_cash_balance
), required (table_name, column_name, category) AS (
    SELECT 'bureau', 'credit_active', unnest(['Active', 'Closed', 'Sold'])
    UNION ALL
    SELECT 'bureau', 'credit_type', unnest(['Consumer credit', 'Credit card', 'Mortgage', 'Car loan', 'Microloan'])
    UNION ALL
    SELECT 'bureau_balance', 'status', unnest(['0', '1', '2', '3', '4', '5', 'C', 'X'])
    UNION ALL
    SELECT 'previous_application', 'name_contract_status', unnest(['Approved', 'Refused'])
    UNION ALL
    SELECT 'previous_application', 'name_contract_type', unnest(['Consumer loans', 'Cash loans', 'Revolving loans'])
    UNION ALL
    SELECT 'pos_cash_balance', 'name_contract_status', unnest(['Completed', 'Canceled', 'Amortized debt', 'XNA'])
)
SELECT table_name, column_name, category, coalesce(n, 0) AS n_rows, needed IS NOT NULL AS is_required
FROM (SELECT *, count(*) AS n FROM cells WHERE category IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT *, true AS needed FROM required) USING (table_name, column_name, category)
