WITH records AS (
    SELECT line_id, list(field ORDER BY field_no) AS fields
    FROM $delivered_fields
    GROUP BY line_id
    HAVING bool_and(CASE WHEN field_no <= 2 THEN is_integer WHEN field_no <= 4 THEN true ELSE is_number END)
)
SELECT
    line_id,
    fields IS NOT NULL AS accepted,
    CAST(fields[1] AS BIGINT) AS sk_id_bureau,
    CAST(fields[2] AS BIGINT) AS sk_id_curr,
    CAST(fields[3] AS VARCHAR) AS credit_active,
    CAST(fields[4] AS VARCHAR) AS credit_type,
    CAST(fields[5] AS DOUBLE) AS days_credit,
    CAST(fields[6] AS DOUBLE) AS days_credit_enddate,
    CAST(fields[7] AS DOUBLE) AS days_enddate_fact,
    CAST(fields[8] AS DOUBLE) AS days_credit_update,
    CAST(fields[9] AS DOUBLE) AS amt_credit_sum,
    CAST(fields[10] AS DOUBLE) AS amt_credit_sum_debt,
    CAST(fields[11] AS DOUBLE) AS amt_credit_sum_overdue,
    CAST(fields[12] AS DOUBLE) AS amt_credit_max_overdue,
    CAST(fields[13] AS DOUBLE) AS amt_annuity
FROM bureau_csv_lines LEFT JOIN records USING (line_id)
WHERE line_no > 1 AND line_text != ''
