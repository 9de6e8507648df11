SELECT * FROM $installments_payments ORDER BY ALL NULLS LAST LIMIT 30000
