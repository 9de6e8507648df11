WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY origin DESC, sk_id_curr) AS place FROM $all_applications
)
SELECT
    column_name,
    category,
    row_number() OVER (PARTITION BY column_name ORDER BY min(place)) - 1 AS code,
    arg_min(sk_id_curr, place) AS first_id,
    count(*) AS n_rows
FROM placed UNPIVOT (category FOR column_name IN (
    name_contract_type, code_gender, flag_own_car, flag_own_realty, name_type_suite, name_income_type,
    name_education_type, name_family_status, name_housing_type, occupation_type, weekday_appr_process_start,
    organization_type, fondkapremont_mode, housetype_mode, wallsmaterial_mode, emergencystate_mode
))
GROUP BY column_name, category
