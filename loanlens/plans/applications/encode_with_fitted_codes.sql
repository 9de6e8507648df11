WITH cells AS (
    SELECT origin, sk_id_curr, column_name, category
    FROM $all_applications UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        name_contract_type, code_gender, flag_own_car, name_income_type, name_education_type, name_family_status,
        name_housing_type, occupation_type, weekday_appr_process_start, organization_type
    ))
), book AS (
    SELECT column_name, category, row_number() OVER (PARTITION BY column_name ORDER BY min(sk_id_curr)) - 1 AS code
    FROM cells
    WHERE origin = 'train' AND category IS NOT NULL
    GROUP BY column_name, category
)
SELECT
    sk_id_curr,
    coalesce(max(code) FILTER (column_name = 'name_contract_type'), -1) AS name_contract_type,
    coalesce(max(code) FILTER (column_name = 'code_gender'), -1) AS code_gender,
    coalesce(max(code) FILTER (column_name = 'flag_own_car'), -1) AS flag_own_car,
    coalesce(max(code) FILTER (column_name = 'name_income_type'), -1) AS name_income_type,
    coalesce(max(code) FILTER (column_name = 'name_education_type'), -1) AS name_education_type,
    coalesce(max(code) FILTER (column_name = 'name_family_status'), -1) AS name_family_status,
    coalesce(max(code) FILTER (column_name = 'name_housing_type'), -1) AS name_housing_type,
    coalesce(max(code) FILTER (column_name = 'occupation_type'), -1) AS occupation_type,
    coalesce(max(code) FILTER (column_name = 'weekday_appr_process_start'), -1) AS weekday_appr_process_start,
    coalesce(max(code) FILTER (column_name = 'organization_type'), -1) AS organization_type,
    count(category) - count(code) AS n_unseen
FROM cells LEFT JOIN book USING (column_name, category)
WHERE origin = 'test'
GROUP BY sk_id_curr
