-- uses: checked_enquiries
SELECT split, row_id, uid, enquiry_type, enquiry_amt, asked AS enquiry_date,
    day(asked)::INT AS e_date, isodow(asked)::INT AS e_day, month(asked)::INT AS e_month,
    year(asked)::INT AS e_year, quarter(asked)::INT AS e_quarter,
    coalesce(isodow(asked) <= 5, false)::INT AS e_is_weekday
FROM (SELECT *, try_cast(enquiry_date AS DATE) AS asked FROM checked_enquiries WHERE NOT bad_date)
