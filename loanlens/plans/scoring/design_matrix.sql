SELECT
    sk_id_curr,
    target,
    [
        age_range, amt_annuity, amt_credit, amt_goods_price, amt_income_total, annuity_to_income_ratio,
        car_to_birth_ratio, car_to_employed_ratio, cnt_children, code_gender, credit_to_annuity_group,
        credit_to_annuity_ratio, credit_to_goods_ratio, credit_to_income_ratio, days_birth, days_employed,
        days_id_publish, days_last_phone_change, days_registration, document_count, employed_to_birth_ratio,
        ext_source_1, ext_source_2, ext_source_3, ext_sources_max, ext_sources_mean, ext_sources_min,
        ext_sources_nanmedian, ext_sources_prod, ext_sources_var, ext_sources_weighted, flag_document_18,
        flag_document_3, flag_document_8, flag_own_car, group1_annuity_median, group1_annuity_std, group1_credit_median,
        group1_credit_std, group1_credit_to_annuity_median, group1_credit_to_annuity_std, group1_ext_sources_median,
        group1_ext_sources_std, group1_income_median, group1_income_std, group2_annuity_median, group2_annuity_std,
        group2_credit_median, group2_credit_std, group2_credit_to_annuity_median, group2_credit_to_annuity_std,
        group2_ext_sources_median, group2_ext_sources_std, group2_income_median, group2_income_std,
        hour_appr_process_start, id_to_birth_ratio, income_to_birth_ratio, income_to_employed_ratio, name_contract_type,
        name_education_type, name_family_status, name_housing_type, name_income_type, new_doc_kurt, occupation_type,
        organization_type, own_car_age, region_rating, weekday_appr_process_start
    ]::DOUBLE[] AS predictors,
    len(predictors) - list_count(predictors) AS n_missing
FROM $application_feature_table
