WITH applications AS $all_applications, peers AS (
    SELECT
        name_education_type,
        occupation_type,
        age_range,
        count(*) AS n,
        median(ext_sources_mean) AS ext_sources_median,
        stddev_samp(ext_sources_mean) AS ext_sources_std,
        median(amt_income_total) AS income_median,
        stddev_samp(amt_income_total) AS income_std,
        median(credit_to_annuity_ratio) AS credit_to_annuity_median,
        stddev_samp(credit_to_annuity_ratio) AS credit_to_annuity_std
    FROM applications
    WHERE origin = 'train' AND is_valid
    GROUP BY ALL
)
SELECT
    sk_id_curr, age_range, coalesce(n, 0) AS n_peers,
    ext_sources_median, ext_sources_std, income_median, income_std, credit_to_annuity_median, credit_to_annuity_std
FROM applications LEFT JOIN peers USING (name_education_type, occupation_type, age_range)
WHERE origin = 'test'
