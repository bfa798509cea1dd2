SELECT *,
    coalesce(strftime(try_strptime(open_date, '%Y-%m-%d'), '%Y-%m-%d') <> open_date,
        open_date IS NOT NULL) AS bad_open,
    coalesce(strftime(try_strptime(closed_date, '%Y-%m-%d'), '%Y-%m-%d') <> closed_date,
        closed_date IS NOT NULL) AS bad_close,
    coalesce(NOT regexp_full_match(payment_hist_string, '[0-9]*'), false) AS bad_history
FROM (
    SELECT 'train' AS split, * FROM train_accounts
    UNION ALL SELECT 'test', * FROM test_accounts
)
