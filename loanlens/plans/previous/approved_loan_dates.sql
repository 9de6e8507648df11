SELECT
    sk_id_curr,
    count(*) AS n_approved,
    count(*) FILTER (is_running) AS n_running,
    max(days_first_drawing) AS approved_days_first_drawing_max,
    avg(days_first_drawing) AS approved_days_first_drawing_mean,
    min(days_first_due) AS approved_days_first_due_min,
    avg(days_first_due) AS approved_days_first_due_mean,
    max(days_last_due) AS approved_days_last_due_max,
    avg(days_last_due) AS approved_days_last_due_mean,
    min(days_last_due_1st_version) AS approved_days_last_due_1st_version_min,
    max(days_last_due_1st_version) AS approved_days_last_due_1st_version_max,
    avg(days_last_due_1st_version) AS approved_days_last_due_1st_version_mean,
    min(days_last_due_diff) AS approved_days_last_due_diff_min,
    max(days_last_due_diff) AS approved_days_last_due_diff_max,
    avg(days_last_due_diff) AS approved_days_last_due_diff_mean,
    avg(days_termination) AS approved_days_termination_mean
FROM $previous_loans_with_known_dates
WHERE name_contract_status = 'Approved'
GROUP BY sk_id_curr
