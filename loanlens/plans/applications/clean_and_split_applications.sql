SELECT
    sk_id_curr,
    origin,
    CASE
        WHEN code_gender = 'XNA' THEN 'bad_gender'
        WHEN NOT is_valid THEN 'bad_income'
        WHEN target IS NULL THEN 'to_score'
        ELSE 'labelled'
    END AS subset,
    target,
    days_employed,
    days_last_phone_change
FROM $all_applications
