-- uses: monthly_delays
SELECT credit_type, month_no, count(*) AS n_accounts, count(*) FILTER (delay_days > 0) AS n_late,
    count(*) FILTER (delay_days >= 90) AS n_late_90, avg(delay_days) AS mean_delay,
    max(delay_days) AS max_delay
FROM monthly_delays
WHERE credit_type IS NOT NULL
GROUP BY credit_type, month_no
