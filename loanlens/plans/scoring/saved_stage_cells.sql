WITH joined AS (
    SELECT
        * EXCLUDE (sk_id_bureau, sk_id_prev, "index", level_0),
        bureau_amt_credit_sum_mean / nullif(amt_income_total, 0) AS bureau_income_credit_ratio,
        bureau_active_amt_credit_sum_sum / nullif(amt_income_total, 0) AS bureau_active_credit_to_income_ratio,
        approved_amt_credit_min / nullif(amt_credit, 0) AS current_to_approved_credit_min_ratio,
        approved_amt_credit_max / nullif(amt_credit, 0) AS current_to_approved_credit_max_ratio,
        approved_amt_credit_mean / nullif(amt_credit, 0) AS current_to_approved_credit_mean_ratio,
        approved_amt_annuity_max / nullif(amt_annuity, 0) AS current_to_approved_annuity_max_ratio,
        approved_amt_annuity_mean / nullif(amt_annuity, 0) AS current_to_approved_annuity_mean_ratio,
        ins_amt_payment_min / nullif(amt_annuity, 0) AS payment_min_to_annuity_ratio,
        ins_amt_payment_max / nullif(amt_annuity, 0) AS payment_max_to_annuity_ratio,
        ins_amt_payment_mean / nullif(amt_annuity, 0) AS payment_mean_to_annuity_ratio,
        bureau_amt_annuity_mean / nullif(amt_annuity, 0) AS current_to_bureau_annuity_mean_ratio,
        approved_credit_to_annuity_ratio_max / nullif(credit_to_annuity_ratio, 0) AS cta_credit_to_annuity_max_ratio,
        approved_credit_to_annuity_ratio_mean / nullif(credit_to_annuity_ratio, 0) AS cta_credit_to_annuity_mean_ratio,
        approved_days_decision_mean / nullif(days_birth, 0) AS days_decision_mean_to_birth,
        bureau_days_credit_mean / nullif(days_birth, 0) AS days_credit_mean_to_birth,
        approved_days_decision_mean / nullif(days_employed, 0) AS days_decision_mean_to_employed,
        bureau_days_credit_mean / nullif(days_employed, 0) AS days_credit_mean_to_employed,
        hour_appr_process_start / nullif(prev_hour_appr_process_start_mean, 0) AS hour_appr_ratio,
        hour_appr_process_start - prev_hour_appr_process_start_mean AS hour_appr_difference
    FROM $saved_application
    LEFT JOIN $saved_bureau USING (sk_id_curr)
    LEFT JOIN $saved_previous USING (sk_id_curr)
    LEFT JOIN $saved_pos_cash USING (sk_id_curr)
    LEFT JOIN $saved_installments USING (sk_id_curr)
    LEFT JOIN $saved_credit_card USING (sk_id_curr)
), cells AS (
    FROM (SELECT credit_to_annuity_ratio AS term, CAST(COLUMNS(*) AS DOUBLE) FROM joined)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (sk_id_curr, target, term))))
), described AS (
    SELECT sk_id_curr, target, term, feature, [avg(x) OVER peers, median(x) OVER peers, stddev_samp(x) OVER peers] AS xs
    FROM cells
    WHERE feature IN (
        'ext_source_1', 'ext_source_2', 'ext_source_3', 'ext_sources_prod', 'ext_sources_mean', 'days_birth',
        'days_employed', 'days_registration', 'credit_to_goods_ratio', 'employed_to_birth_ratio',
        'bureau_active_days_credit_mean', 'approved_cnt_payment_mean', 'ins_days_entry_payment_max'
    )
    WINDOW peers AS (PARTITION BY feature, term)
)
SELECT sk_id_curr, target, feature, x FROM cells
UNION ALL
SELECT sk_id_curr, target, concat_ws('_', 'ctar', feature, statistic), CASE WHEN term IS NOT NULL THEN xs[place] END
FROM described, (VALUES (1, 'mean'), (2, 'median'), (3, 'std')) AS kinds(place, statistic)
