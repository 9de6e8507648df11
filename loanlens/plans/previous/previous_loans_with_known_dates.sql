SELECT * REPLACE (
    nullif(days_first_drawing, 365243) AS days_first_drawing,
    nullif(days_first_due, 365243) AS days_first_due,
    nullif(days_last_due_1st_version, 365243) AS days_last_due_1st_version,
    nullif(days_last_due, 365243) AS days_last_due,
    nullif(days_termination, 365243) AS days_termination,
    nullif(days_last_due_1st_version, 365243) - nullif(days_last_due, 365243) AS days_last_due_diff
)
FROM $previous_loans
