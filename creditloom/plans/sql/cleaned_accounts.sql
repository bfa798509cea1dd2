-- uses: checked_accounts
SELECT split, row_id, uid, credit_type,
    CASE WHEN isfinite(loan_amount) THEN loan_amount END AS loan_amount,
    CASE WHEN isfinite(amount_overdue) THEN amount_overdue END AS amount_overdue,
    try_cast(open_date AS DATE) AS open_date,
    CASE
        WHEN closed_date IS NOT NULL THEN try_cast(closed_date AS DATE)
        WHEN amount_overdue = 0
            THEN (try_cast(open_date AS DATE) + to_months(len(delays)::INT))::DATE
        ELSE DATE '2021-01-01'
    END AS closed_date,
    delays
FROM (
    SELECT *,
        try_cast(regexp_extract_all(coalesce(payment_hist_string, ''), '.{1,3}') AS INT[]) AS delays
    FROM checked_accounts
    WHERE NOT (bad_open OR bad_close OR bad_history)
)
