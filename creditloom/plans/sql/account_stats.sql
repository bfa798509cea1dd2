-- uses: cleaned_accounts, account_row_features
SELECT split, uid,
    count(loan_amount) AS loan_amount_count, coalesce(sum(loan_amount), 0) AS loan_amount_sum,
    avg(loan_amount) AS loan_amount_mean,
    max(loan_amount) AS loan_amount_max, min(loan_amount) AS loan_amount_min,
    coalesce(sum(amount_overdue), 0) AS amount_overdue_sum,
    avg(amount_overdue) AS amount_overdue_mean,
    max(amount_overdue) AS amount_overdue_max, min(amount_overdue) AS amount_overdue_min,
    max(open_date) AS open_date_max, min(open_date) AS open_date_min,
    max(closed_date) AS closed_date_max, min(closed_date) AS closed_date_min,
    sum(max_delay)::BIGINT AS max_delay_sum, max(max_delay) AS max_delay_max,
    sum(avg_delay) AS avg_delay_sum, max(avg_delay) AS avg_delay_max,
    min(avg_delay) AS avg_delay_min,
    avg(loan_duration_m) AS loan_duration_m_mean, max(loan_duration_m) AS loan_duration_m_max,
    min(loan_duration_m) AS loan_duration_m_min,
    max(is_loan_active) AS is_loan_active_max, count(DISTINCT credit_type) AS credit_type_nunique
FROM cleaned_accounts JOIN account_row_features USING (split, row_id, uid)
GROUP BY split, uid
