SELECT *,
    coalesce(strftime(try_strptime(enquiry_date, '%Y-%m-%d'), '%Y-%m-%d') <> enquiry_date,
        enquiry_date IS NOT NULL) AS bad_date
FROM (
    SELECT 'train' AS split, * FROM train_enquiries
    UNION ALL SELECT 'test', * FROM test_enquiries
)
