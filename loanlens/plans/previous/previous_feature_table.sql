-- The 189 fixed features of the stage of earlier applications: each slice is filtered, grouped and joined on its own.
WITH loans AS $previous_loans, cleaned AS $previous_loans_with_known_dates, overall AS (
    SELECT
        sk_id_curr,
        min(amt_annuity) AS prev_amt_annuity_min,
        max(amt_annuity) AS prev_amt_annuity_max,
        avg(amt_annuity) AS prev_amt_annuity_mean,
        max(amt_down_payment) AS prev_amt_down_payment_max,
        avg(amt_down_payment) AS prev_amt_down_payment_mean,
        min(application_credit_diff) AS prev_application_credit_diff_min,
        max(application_credit_diff) AS prev_application_credit_diff_max,
        avg(application_credit_diff) AS prev_application_credit_diff_mean,
        min(application_credit_ratio) AS prev_application_credit_ratio_min,
        max(application_credit_ratio) AS prev_application_credit_ratio_max,
        avg(application_credit_ratio) AS prev_application_credit_ratio_mean,
        var_samp(application_credit_ratio) AS prev_application_credit_ratio_var,
        max(cnt_payment) AS prev_cnt_payment_max,
        avg(cnt_payment) AS prev_cnt_payment_mean,
        avg(credit_to_annuity_ratio) AS prev_credit_to_annuity_ratio_mean,
        max(credit_to_annuity_ratio) AS prev_credit_to_annuity_ratio_max,
        min(days_decision) AS prev_days_decision_min,
        max(days_decision) AS prev_days_decision_max,
        avg(days_decision) AS prev_days_decision_mean,
        max(days_termination) AS prev_days_termination_max,
        avg(down_payment_to_credit) AS prev_down_payment_to_credit_mean,
        min(hour_appr_process_start) AS prev_hour_appr_process_start_min,
        max(hour_appr_process_start) AS prev_hour_appr_process_start_max,
        avg(hour_appr_process_start) AS prev_hour_appr_process_start_mean,
        max(rate_down_payment) AS prev_rate_down_payment_max,
        avg(rate_down_payment) AS prev_rate_down_payment_mean,
        count(DISTINCT sk_id_prev) AS prev_sk_id_prev_nunique
    FROM cleaned
    GROUP BY sk_id_curr
), running AS (
    SELECT
        sk_id_curr,
        max(amt_annuity) AS prev_active_amt_annuity_max,
        coalesce(sum(amt_annuity), 0) AS prev_active_amt_annuity_sum,
        max(amt_application) AS prev_active_amt_application_max,
        avg(amt_application) AS prev_active_amt_application_mean,
        coalesce(sum(amt_credit), 0) AS prev_active_amt_credit_sum,
        max(amt_down_payment) AS prev_active_amt_down_payment_max,
        avg(amt_down_payment) AS prev_active_amt_down_payment_mean,
        coalesce(sum(amt_payment), 0) AS prev_active_amt_payment_sum,
        avg(cnt_payment) AS prev_active_cnt_payment_mean,
        coalesce(sum(cnt_payment), 0) AS prev_active_cnt_payment_sum,
        min(days_decision) AS prev_active_days_decision_min,
        avg(days_decision) AS prev_active_days_decision_mean,
        min(days_last_due_1st_version) AS prev_active_days_last_due_1st_version_min,
        max(days_last_due_1st_version) AS prev_active_days_last_due_1st_version_max,
        avg(days_last_due_1st_version) AS prev_active_days_last_due_1st_version_mean,
        avg(instalment_payment_diff) AS prev_active_instalment_payment_diff_mean,
        max(instalment_payment_diff) AS prev_active_instalment_payment_diff_max,
        max(remaining_debt) AS prev_active_remaining_debt_max,
        avg(remaining_debt) AS prev_active_remaining_debt_mean,
        coalesce(sum(remaining_debt), 0) AS prev_active_remaining_debt_sum,
        avg(repayment_ratio) AS prev_active_repayment_ratio_mean,
        avg(simple_interests) AS prev_active_simple_interests_mean,
        count(DISTINCT sk_id_prev) AS prev_active_sk_id_prev_nunique
    FROM loans
    WHERE is_running
    GROUP BY sk_id_curr
), approved AS (
    SELECT
        sk_id_curr,
        min(amt_annuity) AS approved_amt_annuity_min,
        max(amt_annuity) AS approved_amt_annuity_max,
        avg(amt_annuity) AS approved_amt_annuity_mean,
        min(amt_credit) AS approved_amt_credit_min,
        max(amt_credit) AS approved_amt_credit_max,
        avg(amt_credit) AS approved_amt_credit_mean,
        max(amt_down_payment) AS approved_amt_down_payment_max,
        max(amt_goods_price) AS approved_amt_goods_price_max,
        max(application_credit_diff) AS approved_application_credit_diff_max,
        min(application_credit_ratio) AS approved_application_credit_ratio_min,
        max(application_credit_ratio) AS approved_application_credit_ratio_max,
        avg(application_credit_ratio) AS approved_application_credit_ratio_mean,
        max(cnt_payment) AS approved_cnt_payment_max,
        avg(cnt_payment) AS approved_cnt_payment_mean,
        avg(credit_to_annuity_ratio) AS approved_credit_to_annuity_ratio_mean,
        max(credit_to_annuity_ratio) AS approved_credit_to_annuity_ratio_max,
        min(days_decision) AS approved_days_decision_min,
        avg(days_decision) AS approved_days_decision_mean,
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
        avg(days_termination) AS approved_days_termination_mean,
        min(hour_appr_process_start) AS approved_hour_appr_process_start_min,
        max(hour_appr_process_start) AS approved_hour_appr_process_start_max,
        min(simple_interests) AS approved_simple_interests_min,
        max(simple_interests) AS approved_simple_interests_max,
        avg(simple_interests) AS approved_simple_interests_mean,
        count(DISTINCT sk_id_prev) AS approved_sk_id_prev_nunique
    FROM loans
    WHERE name_contract_status = 'Approved'
    GROUP BY sk_id_curr
), refused AS (
    SELECT
        sk_id_curr,
        max(amt_application) AS refused_amt_application_max,
        avg(amt_application) AS refused_amt_application_mean,
        min(amt_credit) AS refused_amt_credit_min,
        max(amt_credit) AS refused_amt_credit_max,
        min(application_credit_diff) AS refused_application_credit_diff_min,
        max(application_credit_diff) AS refused_application_credit_diff_max,
        avg(application_credit_diff) AS refused_application_credit_diff_mean,
        var_samp(application_credit_diff) AS refused_application_credit_diff_var,
        min(application_credit_ratio) AS refused_application_credit_ratio_min,
        avg(application_credit_ratio) AS refused_application_credit_ratio_mean,
        max(cnt_payment) AS refused_cnt_payment_max,
        avg(cnt_payment) AS refused_cnt_payment_mean,
        min(days_decision) AS refused_days_decision_min,
        max(days_decision) AS refused_days_decision_max,
        avg(days_decision) AS refused_days_decision_mean,
        avg(name_contract_type_cash_loans) AS refused_name_contract_type_cash_loans_mean,
        avg(name_contract_type_consumer_loans) AS refused_name_contract_type_consumer_loans_mean,
        avg(name_contract_type_revolving_loans) AS refused_name_contract_type_revolving_loans_mean
    FROM cleaned
    WHERE name_contract_status = 'Refused'
    GROUP BY sk_id_curr
), consumer AS (
    SELECT
        sk_id_curr,
        avg(amt_annuity) AS prev_consumer_amt_annuity_mean,
        max(amt_annuity) AS prev_consumer_amt_annuity_max,
        coalesce(sum(amt_credit), 0) AS prev_consumer_amt_credit_sum,
        min(application_credit_diff) AS prev_consumer_application_credit_diff_min,
        var_samp(application_credit_diff) AS prev_consumer_application_credit_diff_var,
        min(application_credit_ratio) AS prev_consumer_application_credit_ratio_min,
        max(application_credit_ratio) AS prev_consumer_application_credit_ratio_max,
        avg(application_credit_ratio) AS prev_consumer_application_credit_ratio_mean,
        avg(cnt_payment) AS prev_consumer_cnt_payment_mean,
        max(days_decision) AS prev_consumer_days_decision_max,
        max(days_last_due_1st_version) AS prev_consumer_days_last_due_1st_version_max,
        avg(days_last_due_1st_version) AS prev_consumer_days_last_due_1st_version_mean,
        min(simple_interests) AS prev_consumer_simple_interests_min,
        avg(simple_interests) AS prev_consumer_simple_interests_mean,
        max(simple_interests) AS prev_consumer_simple_interests_max,
        var_samp(simple_interests) AS prev_consumer_simple_interests_var
    FROM cleaned
    WHERE name_contract_type = 'Consumer loans'
    GROUP BY sk_id_curr
), cash AS (
    SELECT
        sk_id_curr,
        avg(amt_annuity) AS prev_cash_amt_annuity_mean,
        max(amt_annuity) AS prev_cash_amt_annuity_max,
        coalesce(sum(amt_credit), 0) AS prev_cash_amt_credit_sum,
        min(application_credit_diff) AS prev_cash_application_credit_diff_min,
        var_samp(application_credit_diff) AS prev_cash_application_credit_diff_var,
        min(application_credit_ratio) AS prev_cash_application_credit_ratio_min,
        max(application_credit_ratio) AS prev_cash_application_credit_ratio_max,
        avg(application_credit_ratio) AS prev_cash_application_credit_ratio_mean,
        avg(cnt_payment) AS prev_cash_cnt_payment_mean,
        max(days_decision) AS prev_cash_days_decision_max,
        max(days_last_due_1st_version) AS prev_cash_days_last_due_1st_version_max,
        avg(days_last_due_1st_version) AS prev_cash_days_last_due_1st_version_mean,
        min(simple_interests) AS prev_cash_simple_interests_min,
        avg(simple_interests) AS prev_cash_simple_interests_mean,
        max(simple_interests) AS prev_cash_simple_interests_max,
        var_samp(simple_interests) AS prev_cash_simple_interests_var
    FROM cleaned
    WHERE name_contract_type = 'Cash loans'
    GROUP BY sk_id_curr
), last6m AS (
    SELECT
        sk_id_curr,
        avg(amt_annuity) AS prev_last6m_amt_annuity_mean,
        max(amt_annuity) AS prev_last6m_amt_annuity_max,
        coalesce(sum(amt_credit), 0) AS prev_last6m_amt_credit_sum,
        min(application_credit_diff) AS prev_last6m_application_credit_diff_min,
        min(application_credit_ratio) AS prev_last6m_application_credit_ratio_min,
        max(application_credit_ratio) AS prev_last6m_application_credit_ratio_max,
        avg(application_credit_ratio) AS prev_last6m_application_credit_ratio_mean,
        min(days_decision) AS prev_last6m_days_decision_min,
        avg(days_decision) AS prev_last6m_days_decision_mean,
        min(days_last_due_1st_version) AS prev_last6m_days_last_due_1st_version_min,
        max(days_last_due_1st_version) AS prev_last6m_days_last_due_1st_version_max,
        avg(days_last_due_1st_version) AS prev_last6m_days_last_due_1st_version_mean,
        avg(name_contract_type_cash_loans) AS prev_last6m_name_contract_type_cash_loans_mean,
        avg(name_contract_type_consumer_loans) AS prev_last6m_name_contract_type_consumer_loans_mean,
        avg(name_contract_type_revolving_loans) AS prev_last6m_name_contract_type_revolving_loans_mean,
        avg(simple_interests) AS prev_last6m_simple_interests_mean,
        max(simple_interests) AS prev_last6m_simple_interests_max
    FROM cleaned
    WHERE days_decision >= -180
    GROUP BY sk_id_curr
), last12m AS (
    SELECT
        sk_id_curr,
        avg(amt_annuity) AS prev_last12m_amt_annuity_mean,
        max(amt_annuity) AS prev_last12m_amt_annuity_max,
        coalesce(sum(amt_credit), 0) AS prev_last12m_amt_credit_sum,
        min(application_credit_diff) AS prev_last12m_application_credit_diff_min,
        min(application_credit_ratio) AS prev_last12m_application_credit_ratio_min,
        max(application_credit_ratio) AS prev_last12m_application_credit_ratio_max,
        avg(application_credit_ratio) AS prev_last12m_application_credit_ratio_mean,
        min(days_decision) AS prev_last12m_days_decision_min,
        avg(days_decision) AS prev_last12m_days_decision_mean,
        min(days_last_due_1st_version) AS prev_last12m_days_last_due_1st_version_min,
        max(days_last_due_1st_version) AS prev_last12m_days_last_due_1st_version_max,
        avg(days_last_due_1st_version) AS prev_last12m_days_last_due_1st_version_mean,
        avg(name_contract_type_cash_loans) AS prev_last12m_name_contract_type_cash_loans_mean,
        avg(name_contract_type_consumer_loans) AS prev_last12m_name_contract_type_consumer_loans_mean,
        avg(name_contract_type_revolving_loans) AS prev_last12m_name_contract_type_revolving_loans_mean,
        avg(simple_interests) AS prev_last12m_simple_interests_mean,
        max(simple_interests) AS prev_last12m_simple_interests_max
    FROM cleaned
    WHERE days_decision >= -360
    GROUP BY sk_id_curr
), last24m AS (
    SELECT
        sk_id_curr,
        avg(amt_annuity) AS prev_last24m_amt_annuity_mean,
        max(amt_annuity) AS prev_last24m_amt_annuity_max,
        coalesce(sum(amt_credit), 0) AS prev_last24m_amt_credit_sum,
        min(application_credit_diff) AS prev_last24m_application_credit_diff_min,
        min(application_credit_ratio) AS prev_last24m_application_credit_ratio_min,
        max(application_credit_ratio) AS prev_last24m_application_credit_ratio_max,
        avg(application_credit_ratio) AS prev_last24m_application_credit_ratio_mean,
        min(days_decision) AS prev_last24m_days_decision_min,
        avg(days_decision) AS prev_last24m_days_decision_mean,
        min(days_last_due_1st_version) AS prev_last24m_days_last_due_1st_version_min,
        max(days_last_due_1st_version) AS prev_last24m_days_last_due_1st_version_max,
        avg(days_last_due_1st_version) AS prev_last24m_days_last_due_1st_version_mean,
        avg(name_contract_type_cash_loans) AS prev_last24m_name_contract_type_cash_loans_mean,
        avg(name_contract_type_consumer_loans) AS prev_last24m_name_contract_type_consumer_loans_mean,
        avg(name_contract_type_revolving_loans) AS prev_last24m_name_contract_type_revolving_loans_mean,
        avg(simple_interests) AS prev_last24m_simple_interests_mean,
        max(simple_interests) AS prev_last24m_simple_interests_max
    FROM cleaned
    WHERE days_decision >= -720
    GROUP BY sk_id_curr
)
SELECT *, prev_active_amt_payment_sum / nullif(prev_active_amt_credit_sum, 0) AS total_repayment_ratio
FROM overall
LEFT JOIN running USING (sk_id_curr)
LEFT JOIN approved USING (sk_id_curr)
LEFT JOIN refused USING (sk_id_curr)
LEFT JOIN consumer USING (sk_id_curr)
LEFT JOIN cash USING (sk_id_curr)
LEFT JOIN last6m USING (sk_id_curr)
LEFT JOIN last12m USING (sk_id_curr)
LEFT JOIN last24m USING (sk_id_curr)
