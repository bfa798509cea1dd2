-- uses: cleaned_accounts
SELECT split, row_id, uid,
    open_date::VARCHAR AS o_date_str,
    coalesce(o_date_str[6:] IN ('01-01', '04-01', '07-01', '10-01'), false)::INT
        AS o_is_quarter_start,
    coalesce(o_date_str[6:] IN ('03-31', '06-30', '09-30', '12-31'), false)::INT
        AS o_is_quarter_end,
    closed_date::VARCHAR AS c_date_str,
    coalesce(c_date_str[6:] IN ('01-01', '04-01', '07-01', '10-01'), false)::INT
        AS c_is_quarter_start,
    coalesce(c_date_str[6:] IN ('03-31', '06-30', '09-30', '12-31'), false)::INT
        AS c_is_quarter_end
FROM cleaned_accounts
