-- uses: enquiry_row_features
SELECT window_days, n_enquiries, count(*) AS n_applicants, sum(target)::BIGINT AS n_defaults,
    avg(target) AS default_rate
FROM (
    SELECT target, window_days,
        least(count(*) FILTER (DATE '2021-01-01' - enquiry_date BETWEEN 0 AND window_days - 1), 10)
            ::INT AS n_enquiries
    FROM (SELECT uid, target, unnest([30, 90, 365]) AS window_days FROM train_flags)
    LEFT JOIN (FROM enquiry_row_features WHERE split = 'train') USING (uid)
    WHERE target IN (0, 1)
    GROUP BY uid, target, window_days
)
GROUP BY window_days, n_enquiries
