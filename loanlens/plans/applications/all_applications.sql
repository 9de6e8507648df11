-- Both application tables, uncleaned, with the values that define validity and peer groups.
SELECT
    * REPLACE (
        nullif(days_employed, 365243) AS days_employed,
        nullif(days_last_phone_change, 0) AS days_last_phone_change
    ),
    coalesce(code_gender IS DISTINCT FROM 'XNA' AND amt_income_total < 20000000, false) AS is_valid,
    list_avg([ext_source_1, ext_source_2, ext_source_3]) AS ext_sources_mean,
    amt_credit / nullif(amt_annuity, 0) AS credit_to_annuity_ratio,
    CASE
        WHEN -days_birth / 365 <= 27 THEN 1
        WHEN -days_birth / 365 <= 40 THEN 2
        WHEN -days_birth / 365 <= 50 THEN 3
        WHEN -days_birth / 365 <= 65 THEN 4
        WHEN -days_birth / 365 <= 99 THEN 5
        ELSE 0
    END AS age_range,
    CASE
        WHEN credit_to_annuity_ratio <= 6 THEN 1
        WHEN credit_to_annuity_ratio <= 12 THEN 2
        WHEN credit_to_annuity_ratio <= 18 THEN 3
        WHEN credit_to_annuity_ratio <= 24 THEN 4
        WHEN credit_to_annuity_ratio <= 30 THEN 5
        WHEN credit_to_annuity_ratio <= 36 THEN 6
        ELSE 7
    END AS credit_to_annuity_group
FROM (
    SELECT *, 'train' AS origin FROM $application_train
    UNION ALL BY NAME
    SELECT *, 'test' AS origin FROM $application_test
)
