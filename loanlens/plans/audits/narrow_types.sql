WITH declared AS (
    SELECT 'application_train' AS table_name, column_name, column_type FROM (DESCRIBE application_train)
    UNION ALL
    SELECT 'previous_application' AS table_name, column_name, column_type FROM (DESCRIBE previous_application)
    UNION ALL
    SELECT 'installments_payments' AS table_name, column_name, column_type FROM (DESCRIBE installments_payments)
    UNION ALL
    SELECT 'credit_card_balance' AS table_name, column_name, column_type FROM (DESCRIBE credit_card_balance)
), cells AS (
    SELECT 'application_train' AS table_name, *
    FROM (SELECT TRY_CAST(COLUMNS(*) AS DOUBLE) FROM $application_train)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'previous_application' AS table_name, *
    FROM (SELECT TRY_CAST(COLUMNS(*) AS DOUBLE) FROM $previous_application)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'installments_payments' AS table_name, *
    FROM (SELECT TRY_CAST(COLUMNS(*) AS DOUBLE) FROM $installments_payments)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'credit_card_balance' AS table_name, *
    FROM (SELECT TRY_CAST(COLUMNS(*) AS DOUBLE) FROM $credit_card_balance)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) - count(x) AS n_missing,
    min(x) AS min_value,
    max(x) AS max_value,
    CASE
        WHEN count(x) = 0 THEN replace(lower(column_type), 'integer', 'int')
        WHEN column_type = 'DOUBLE'
            THEN if(count(*) FILTER (TRY_CAST(x AS FLOAT)::DOUBLE = x) = count(x), 'float', 'double')
        WHEN min(x) > -128 AND max(x) < 127 THEN 'tinyint'
        WHEN min(x) > -32768 AND max(x) < 32767 THEN 'smallint'
        WHEN min(x) > -2147483648 AND max(x) < 2147483647 THEN 'int'
        ELSE 'bigint'
    END AS narrow_type
FROM declared LEFT JOIN cells USING (table_name, column_name)
WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
GROUP BY table_name, column_name, column_type
