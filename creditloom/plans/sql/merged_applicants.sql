-- uses: joined_applicants
SELECT split, uid,
    COLUMNS('^(loan_amount|amount_overdue|open_date|closed_date|..._delay|loan_duration|is_loan)_'),
    credit_type_nunique,
    if(credit_types IS NULL, NULL, array_to_string(list_transform([
        o_date_first, o_date_last, o_day_first, o_day_last,
        o_month_first, o_month_last, o_year_first, o_year_last,
        o_quarter_first, o_quarter_last, o_is_weekday_first, o_is_weekday_last,
        c_date_first, c_date_last, c_day_first, c_day_last,
        c_month_first, c_month_last, c_year_first, c_year_last,
        c_quarter_first, c_quarter_last, c_is_weekday_first, c_is_weekday_last
    ], lambda part: coalesce(part::VARCHAR, '')), '|')) AS account_calendar,
    credit_types,
    COLUMNS('^enquiry_(amt|date|type)_'),
    if(enquiry_types IS NULL, NULL, array_to_string(list_transform([
        e_date_first, e_date_last, e_day_first, e_day_last,
        e_month_first, e_month_last, e_year_first, e_year_last,
        e_quarter_first, e_quarter_last, e_is_weekday_first, e_is_weekday_last
    ], lambda part: coalesce(part::VARCHAR, '')), '|')) AS enquiry_calendar,
    enquiry_types, name_contract_type, target
FROM joined_applicants
