-- One row per column of each valid application, with its value as a number or as a category.
SELECT
    origin, TRY_CAST(target AS INTEGER) AS target, feature,
    CASE WHEN column_type != 'VARCHAR' THEN CAST(spelled AS DOUBLE) END AS number,
    CASE WHEN column_type = 'VARCHAR' THEN spelled END AS category
FROM (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM $all_applications WHERE is_valid)
    UNPIVOT INCLUDE NULLS (spelled FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, target, origin))))
)
JOIN (DESCRIBE application_train) ON feature = column_name
