WITH links (child_table, key_column) AS (
    VALUES
        ('bureau', 'sk_id_curr'),
        ('previous_application', 'sk_id_curr'),
        ('pos_cash_balance', 'sk_id_curr'),
        ('installments_payments', 'sk_id_curr'),
        ('credit_card_balance', 'sk_id_curr'),
        ('bureau_balance', 'sk_id_bureau'),
        ('pos_cash_balance', 'sk_id_prev'),
        ('installments_payments', 'sk_id_prev'),
        ('credit_card_balance', 'sk_id_prev')
), children (child_table, key_column, id, n) AS (
    SELECT 'bureau', 'sk_id_curr', sk_id_curr, count(*) FROM bureau GROUP BY ALL
    UNION ALL SELECT 'previous_application', 'sk_id_curr', sk_id_curr, count(*) FROM previous_application GROUP BY ALL
    UNION ALL SELECT 'pos_cash_balance', 'sk_id_curr', sk_id_curr, count(*) FROM pos_cash_balance GROUP BY ALL
    UNION ALL SELECT 'installments_payments', 'sk_id_curr', sk_id_curr, count(*) FROM installments_payments GROUP BY ALL
    UNION ALL SELECT 'credit_card_balance', 'sk_id_curr', sk_id_curr, count(*) FROM credit_card_balance GROUP BY ALL
    UNION ALL SELECT 'bureau_balance', 'sk_id_bureau', sk_id_bureau, count(*) FROM bureau_balance GROUP BY ALL
    UNION ALL SELECT 'pos_cash_balance', 'sk_id_prev', sk_id_prev, count(*) FROM pos_cash_balance GROUP BY ALL
    UNION ALL SELECT 'installments_payments', 'sk_id_prev', sk_id_prev, count(*) FROM installments_payments GROUP BY ALL
    UNION ALL SELECT 'credit_card_balance', 'sk_id_prev', sk_id_prev, count(*) FROM credit_card_balance GROUP BY ALL
), parents (key_column, id) AS (
    SELECT 'sk_id_curr', sk_id_curr FROM application_train
    UNION SELECT 'sk_id_curr', sk_id_curr FROM application_test
    UNION SELECT 'sk_id_bureau', sk_id_bureau FROM bureau
    UNION SELECT 'sk_id_prev', sk_id_prev FROM previous_application
), matched AS (
    SELECT *
    FROM children
    FULL JOIN (SELECT *, true AS listed FROM links JOIN parents USING (key_column)) USING (child_table, key_column, id)
)
SELECT
    child_table,
    key_column,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    count(n) AS n_keys,
    coalesce(max(n), 0) AS max_rows_per_key,
    coalesce(sum(n) FILTER (listed IS NULL), 0)::BIGINT AS orphan_rows,
    count(n) FILTER (listed IS NULL) AS orphan_keys,
    count(listed) FILTER (n IS NULL) AS childless_parents
FROM links LEFT JOIN matched USING (child_table, key_column)
GROUP BY child_table, key_column
