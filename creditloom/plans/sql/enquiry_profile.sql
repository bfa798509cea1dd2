-- uses: enquiry_row_features, types_held
SELECT * EXCLUDE (types), coalesce(types, '') AS enquiry_types
FROM (
    SELECT split, uid,
        count(enquiry_amt) AS enquiry_amt_count,
        coalesce(sum(enquiry_amt), 0)::BIGINT AS enquiry_amt_sum,
        avg(enquiry_amt) AS enquiry_amt_mean,
        max(enquiry_amt) AS enquiry_amt_max, min(enquiry_amt) AS enquiry_amt_min,
        max(enquiry_date) AS enquiry_date_max, min(enquiry_date) AS enquiry_date_min,
        count(DISTINCT enquiry_type) AS enquiry_type_nunique,
        arg_min(e_date, row_id) AS e_date_first,
        arg_max(e_date, row_id) AS e_date_last,
        arg_min(e_day, row_id) AS e_day_first,
        arg_max(e_day, row_id) AS e_day_last,
        arg_min(e_month, row_id) AS e_month_first,
        arg_max(e_month, row_id) AS e_month_last,
        arg_min(e_year, row_id) AS e_year_first,
        arg_max(e_year, row_id) AS e_year_last,
        arg_min(e_quarter, row_id) AS e_quarter_first,
        arg_max(e_quarter, row_id) AS e_quarter_last,
        arg_min(e_is_weekday, row_id) AS e_is_weekday_first,
        arg_max(e_is_weekday, row_id) AS e_is_weekday_last
    FROM enquiry_row_features
    WHERE uid IS NOT NULL
    GROUP BY split, uid
)
LEFT JOIN (SELECT split, uid, types FROM types_held WHERE kind = 'enquiries') USING (split, uid)
