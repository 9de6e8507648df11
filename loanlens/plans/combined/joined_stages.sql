SELECT *
FROM $application_feature_table
LEFT JOIN $bureau_feature_table USING (sk_id_curr)
LEFT JOIN $previous_feature_table USING (sk_id_curr)
LEFT JOIN $pos_cash_features USING (sk_id_curr)
LEFT JOIN $installment_feature_table USING (sk_id_curr)
LEFT JOIN $credit_card_features USING (sk_id_curr)
