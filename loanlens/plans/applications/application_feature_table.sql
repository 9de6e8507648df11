-- All 72 saved columns of the application stage.
WITH kept AS (
    SELECT
        *,
        row_number() OVER (ORDER BY origin DESC, sk_id_curr) AS place,
        [ext_source_1, ext_source_2, ext_source_3] AS scores,
        [
            flag_document_2, flag_document_3, flag_document_4, flag_document_5, flag_document_6, flag_document_7,
            flag_document_8, flag_document_9, flag_document_10, flag_document_11, flag_document_12,
            flag_document_13, flag_document_14, flag_document_15, flag_document_16, flag_document_17,
            flag_document_18, flag_document_19, flag_document_20, flag_document_21
        ] AS documents,
        name_education_type IS NOT NULL AND occupation_type IS NOT NULL AS in_group1,
        name_education_type IS NOT NULL AND name_income_type IS NOT NULL AS in_group2
    FROM $all_applications
    WHERE is_valid
), first_seen AS (
    SELECT
        *,
        min(if(name_contract_type IS NULL, NULL, place)) OVER (PARTITION BY name_contract_type)
            AS first_name_contract_type,
        min(if(code_gender IS NULL, NULL, place)) OVER (PARTITION BY code_gender)
            AS first_code_gender,
        min(if(flag_own_car IS NULL, NULL, place)) OVER (PARTITION BY flag_own_car)
            AS first_flag_own_car,
        min(if(name_income_type IS NULL, NULL, place)) OVER (PARTITION BY name_income_type)
            AS first_name_income_type,
        min(if(name_education_type IS NULL, NULL, place)) OVER (PARTITION BY name_education_type)
            AS first_name_education_type,
        min(if(name_family_status IS NULL, NULL, place)) OVER (PARTITION BY name_family_status)
            AS first_name_family_status,
        min(if(name_housing_type IS NULL, NULL, place)) OVER (PARTITION BY name_housing_type)
            AS first_name_housing_type,
        min(if(occupation_type IS NULL, NULL, place)) OVER (PARTITION BY occupation_type)
            AS first_occupation_type,
        min(if(weekday_appr_process_start IS NULL, NULL, place)) OVER (PARTITION BY weekday_appr_process_start)
            AS first_weekday_appr_process_start,
        min(if(organization_type IS NULL, NULL, place)) OVER (PARTITION BY organization_type)
            AS first_organization_type
    FROM kept
)
SELECT
    sk_id_curr, target, cnt_children, amt_income_total, amt_credit, amt_annuity, amt_goods_price, days_birth,
    days_employed, days_registration, days_id_publish, own_car_age, region_rating, hour_appr_process_start,
    ext_source_1, ext_source_2, ext_source_3, days_last_phone_change, flag_document_3, flag_document_8,
    flag_document_18, age_range, credit_to_annuity_group, credit_to_annuity_ratio, ext_sources_mean,
    coalesce(list_sum(documents), 0) AS document_count,
    CASE
        WHEN list_count(documents) < 4 THEN NULL
        WHEN list_min(documents) = list_max(documents) THEN 0
        ELSE list_kurtosis(documents)
    END AS new_doc_kurt,
    ext_source_1 * ext_source_2 * ext_source_3 AS ext_sources_prod,
    2 * ext_source_1 + ext_source_2 + 3 * ext_source_3 AS ext_sources_weighted,
    list_min(scores) AS ext_sources_min,
    list_max(scores) AS ext_sources_max,
    list_median(scores) AS ext_sources_nanmedian,
    list_var_pop(scores) AS ext_sources_var,
    amt_credit / nullif(amt_goods_price, 0) AS credit_to_goods_ratio,
    amt_annuity / nullif(amt_income_total, 0) AS annuity_to_income_ratio,
    amt_credit / nullif(amt_income_total, 0) AS credit_to_income_ratio,
    amt_income_total / nullif(days_employed, 0) AS income_to_employed_ratio,
    amt_income_total / nullif(days_birth, 0) AS income_to_birth_ratio,
    days_employed / nullif(days_birth, 0) AS employed_to_birth_ratio,
    days_id_publish / nullif(days_birth, 0) AS id_to_birth_ratio,
    own_car_age / nullif(days_birth, 0) AS car_to_birth_ratio,
    own_car_age / nullif(days_employed, 0) AS car_to_employed_ratio,
    if(in_group1, median(ext_sources_mean) OVER group1, NULL) AS group1_ext_sources_median,
    if(in_group1, stddev_samp(ext_sources_mean) OVER group1, NULL) AS group1_ext_sources_std,
    if(in_group1, median(amt_income_total) OVER group1, NULL) AS group1_income_median,
    if(in_group1, stddev_samp(amt_income_total) OVER group1, NULL) AS group1_income_std,
    if(in_group1, median(credit_to_annuity_ratio) OVER group1, NULL) AS group1_credit_to_annuity_median,
    if(in_group1, stddev_samp(credit_to_annuity_ratio) OVER group1, NULL) AS group1_credit_to_annuity_std,
    if(in_group1, median(amt_credit) OVER group1, NULL) AS group1_credit_median,
    if(in_group1, stddev_samp(amt_credit) OVER group1, NULL) AS group1_credit_std,
    if(in_group1, median(amt_annuity) OVER group1, NULL) AS group1_annuity_median,
    if(in_group1, stddev_samp(amt_annuity) OVER group1, NULL) AS group1_annuity_std,
    if(in_group2, median(ext_sources_mean) OVER group2, NULL) AS group2_ext_sources_median,
    if(in_group2, stddev_samp(ext_sources_mean) OVER group2, NULL) AS group2_ext_sources_std,
    if(in_group2, median(amt_income_total) OVER group2, NULL) AS group2_income_median,
    if(in_group2, stddev_samp(amt_income_total) OVER group2, NULL) AS group2_income_std,
    if(in_group2, median(credit_to_annuity_ratio) OVER group2, NULL) AS group2_credit_to_annuity_median,
    if(in_group2, stddev_samp(credit_to_annuity_ratio) OVER group2, NULL) AS group2_credit_to_annuity_std,
    if(in_group2, median(amt_credit) OVER group2, NULL) AS group2_credit_median,
    if(in_group2, stddev_samp(amt_credit) OVER group2, NULL) AS group2_credit_std,
    if(in_group2, median(amt_annuity) OVER group2, NULL) AS group2_annuity_median,
    if(in_group2, stddev_samp(amt_annuity) OVER group2, NULL) AS group2_annuity_std,
    if(name_contract_type IS NULL, -1, dense_rank() OVER (ORDER BY first_name_contract_type) - 1)
        AS name_contract_type,
    if(code_gender IS NULL, -1, dense_rank() OVER (ORDER BY first_code_gender) - 1)
        AS code_gender,
    if(flag_own_car IS NULL, -1, dense_rank() OVER (ORDER BY first_flag_own_car) - 1)
        AS flag_own_car,
    if(name_income_type IS NULL, -1, dense_rank() OVER (ORDER BY first_name_income_type) - 1)
        AS name_income_type,
    if(name_education_type IS NULL, -1, dense_rank() OVER (ORDER BY first_name_education_type) - 1)
        AS name_education_type,
    if(name_family_status IS NULL, -1, dense_rank() OVER (ORDER BY first_name_family_status) - 1)
        AS name_family_status,
    if(name_housing_type IS NULL, -1, dense_rank() OVER (ORDER BY first_name_housing_type) - 1)
        AS name_housing_type,
    if(occupation_type IS NULL, -1, dense_rank() OVER (ORDER BY first_occupation_type) - 1)
        AS occupation_type,
    if(weekday_appr_process_start IS NULL, -1, dense_rank() OVER (ORDER BY first_weekday_appr_process_start) - 1)
        AS weekday_appr_process_start,
    if(organization_type IS NULL, -1, dense_rank() OVER (ORDER BY first_organization_type) - 1)
        AS organization_type
FROM first_seen
WINDOW
    group1 AS (PARTITION BY name_education_type, occupation_type, age_range),
    group2 AS (PARTITION BY credit_to_annuity_group, name_income_type, name_education_type)
