-- uses: account_stats, account_row_features, types_held
SELECT * EXCLUDE (types), coalesce(types, '') AS credit_types
FROM account_stats
JOIN (
    SELECT split, uid,
        arg_min(o_date, row_id) AS o_date_first,
        arg_max(o_date, row_id) AS o_date_last,
        arg_min(o_day, row_id) AS o_day_first,
        arg_max(o_day, row_id) AS o_day_last,
        arg_min(o_month, row_id) AS o_month_first,
        arg_max(o_month, row_id) AS o_month_last,
        arg_min(o_year, row_id) AS o_year_first,
        arg_max(o_year, row_id) AS o_year_last,
        arg_min(o_quarter, row_id) AS o_quarter_first,
        arg_max(o_quarter, row_id) AS o_quarter_last,
        arg_min(o_is_weekday, row_id) AS o_is_weekday_first,
        arg_max(o_is_weekday, row_id) AS o_is_weekday_last,
        arg_min(c_date, row_id) AS c_date_first,
        arg_max(c_date, row_id) AS c_date_last,
        arg_min(c_day, row_id) AS c_day_first,
        arg_max(c_day, row_id) AS c_day_last,
        arg_min(c_month, row_id) AS c_month_first,
        arg_max(c_month, row_id) AS c_month_last,
        arg_min(c_year, row_id) AS c_year_first,
        arg_max(c_year, row_id) AS c_year_last,
        arg_min(c_quarter, row_id) AS c_quarter_first,
        arg_max(c_quarter, row_id) AS c_quarter_last,
        arg_min(c_is_weekday, row_id) AS c_is_weekday_first,
        arg_max(c_is_weekday, row_id) AS c_is_weekday_last
    FROM account_row_features
    GROUP BY split, uid
) USING (split, uid)
LEFT JOIN (SELECT split, uid, types FROM types_held WHERE kind = 'accounts') USING (split, uid)
