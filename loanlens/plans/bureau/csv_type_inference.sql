SELECT
    file_name,
    field_no,
    CASE
        WHEN bool_and(is_integer) THEN 'bigint'
        WHEN bool_and(is_number) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(field) AS n_values,
    count(*) - count(field) AS n_missing
FROM $delivered_fields
GROUP BY file_name, field_no
