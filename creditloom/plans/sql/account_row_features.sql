-- uses: cleaned_accounts
SELECT split, row_id, uid,
    day(open_date)::INT AS o_date, isodow(open_date)::INT AS o_day,
    month(open_date)::INT AS o_month, year(open_date)::INT AS o_year,
    quarter(open_date)::INT AS o_quarter,
    coalesce(isodow(open_date) <= 5, false)::INT AS o_is_weekday,
    day(closed_date)::INT AS c_date, isodow(closed_date)::INT AS c_day,
    month(closed_date)::INT AS c_month, year(closed_date)::INT AS c_year,
    quarter(closed_date)::INT AS c_quarter,
    coalesce(isodow(closed_date) <= 5, false)::INT AS c_is_weekday,
    round((closed_date - open_date) / 30.41::DOUBLE)::INT AS loan_duration_m,
    coalesce(list_max(delays), 0) AS max_delay,
    coalesce(list_avg(delays), 0) AS avg_delay,
    coalesce(amount_overdue > 0, false)::INT AS is_loan_active
FROM cleaned_accounts
