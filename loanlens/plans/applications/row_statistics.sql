WITH homes AS (
    SELECT
        sk_id_curr,
        [
            commonarea_mode, floorsmax_mode, floorsmin_mode, livingapartments_mode, livingarea_mode,
            nonlivingapartments_mode, nonlivingarea_mode, elevators_medi
        ] AS home
    FROM $all_applications
)
SELECT
    sk_id_curr,
    list_count(home) AS n_present,
    coalesce(list_sum(home), 0) AS row_sum,
    if(n_present = 8, row_sum, NULL) AS row_sum_strict,
    list_min(home) AS row_min,
    list_max(home) AS row_max,
    list_avg(home) AS row_mean,
    list_median(home) AS row_median,
    list_var_pop(home) AS row_variance,
    CASE WHEN n_present < 4 THEN NULL WHEN row_min = row_max THEN 0 ELSE list_kurtosis(home) END AS row_kurtosis
FROM homes
