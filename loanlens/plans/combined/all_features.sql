-- The 668 columns of the wide table that do not depend on which categories occur.
SELECT *
FROM $joined_stages
LEFT JOIN $cross_table_ratios USING (sk_id_curr)
LEFT JOIN (SELECT * EXCLUDE (credit_to_annuity_ratio) FROM $term_cohort_features) USING (sk_id_curr)
