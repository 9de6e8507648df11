WITH applications AS (
    SELECT
        *,
        ext_source_1 * ext_source_2 * ext_source_3 AS ext_sources_prod,
        amt_credit / nullif(amt_goods_price, 0) AS credit_to_goods_ratio,
        days_employed / nullif(days_birth, 0) AS employed_to_birth_ratio
    FROM $applications_with_history
), cohorts AS (
    SELECT
        credit_to_annuity_ratio,
        avg(ext_source_1) AS ctar_ext_source_1_mean,
        median(ext_source_1) AS ctar_ext_source_1_median,
        stddev_samp(ext_source_1) AS ctar_ext_source_1_std,
        avg(ext_source_2) AS ctar_ext_source_2_mean,
        median(ext_source_2) AS ctar_ext_source_2_median,
        stddev_samp(ext_source_2) AS ctar_ext_source_2_std,
        avg(ext_source_3) AS ctar_ext_source_3_mean,
        median(ext_source_3) AS ctar_ext_source_3_median,
        stddev_samp(ext_source_3) AS ctar_ext_source_3_std,
        avg(bureau_active_days_credit_mean) AS ctar_bureau_active_days_credit_mean_mean,
        median(bureau_active_days_credit_mean) AS ctar_bureau_active_days_credit_mean_median,
        stddev_samp(bureau_active_days_credit_mean) AS ctar_bureau_active_days_credit_mean_std,
        avg(approved_cnt_payment_mean) AS ctar_approved_cnt_payment_mean_mean,
        median(approved_cnt_payment_mean) AS ctar_approved_cnt_payment_mean_median,
        stddev_samp(approved_cnt_payment_mean) AS ctar_approved_cnt_payment_mean_std,
        avg(ext_sources_prod) AS ctar_ext_sources_prod_mean,
        median(ext_sources_prod) AS ctar_ext_sources_prod_median,
        stddev_samp(ext_sources_prod) AS ctar_ext_sources_prod_std,
        avg(credit_to_goods_ratio) AS ctar_credit_to_goods_ratio_mean,
        median(credit_to_goods_ratio) AS ctar_credit_to_goods_ratio_median,
        stddev_samp(credit_to_goods_ratio) AS ctar_credit_to_goods_ratio_std,
        avg(ins_days_entry_payment_max) AS ctar_ins_days_entry_payment_max_mean,
        median(ins_days_entry_payment_max) AS ctar_ins_days_entry_payment_max_median,
        stddev_samp(ins_days_entry_payment_max) AS ctar_ins_days_entry_payment_max_std,
        avg(employed_to_birth_ratio) AS ctar_employed_to_birth_ratio_mean,
        median(employed_to_birth_ratio) AS ctar_employed_to_birth_ratio_median,
        stddev_samp(employed_to_birth_ratio) AS ctar_employed_to_birth_ratio_std,
        avg(ext_sources_mean) AS ctar_ext_sources_mean_mean,
        median(ext_sources_mean) AS ctar_ext_sources_mean_median,
        stddev_samp(ext_sources_mean) AS ctar_ext_sources_mean_std,
        avg(days_registration) AS ctar_days_registration_mean,
        median(days_registration) AS ctar_days_registration_median,
        stddev_samp(days_registration) AS ctar_days_registration_std,
        avg(days_employed) AS ctar_days_employed_mean,
        median(days_employed) AS ctar_days_employed_median,
        stddev_samp(days_employed) AS ctar_days_employed_std,
        avg(days_birth) AS ctar_days_birth_mean,
        median(days_birth) AS ctar_days_birth_median,
        stddev_samp(days_birth) AS ctar_days_birth_std
    FROM applications
    GROUP BY credit_to_annuity_ratio
)
SELECT *
FROM (SELECT sk_id_curr, credit_to_annuity_ratio FROM applications)
LEFT JOIN cohorts USING (credit_to_annuity_ratio)
