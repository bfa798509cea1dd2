-- uses: account_stats
SELECT
    CASE
        WHEN max_delay_max IS NULL THEN 'no_accounts'
        WHEN max_delay_max = 0 THEN '0'
        WHEN max_delay_max < 30 THEN '1-29'
        WHEN max_delay_max < 60 THEN '30-59'
        WHEN max_delay_max < 90 THEN '60-89'
        ELSE '90+'
    END AS delay_band,
    coalesce(is_loan_active_max = 1, false) AS has_overdue,
    count(*) AS n_applicants, sum(target)::BIGINT AS n_defaults, avg(target) AS default_rate
FROM train_flags LEFT JOIN (FROM account_stats WHERE split = 'train') USING (uid)
WHERE target IN (0, 1)
GROUP BY ALL
