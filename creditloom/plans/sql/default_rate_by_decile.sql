-- uses: numeric_values
SELECT feature, if(value IS NULL, 0, 1 + 10 * smaller // known)::INT AS decile,
    min(value) AS min_value, max(value) AS max_value,
    count(*) AS n_applicants, sum(target)::BIGINT AS n_defaults, avg(target) AS default_rate
FROM (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1 AS smaller,
        count(value) OVER (PARTITION BY feature) AS known
    FROM numeric_values
    WHERE split = 'train' AND target IN (0, 1) AND feature IN (
        'loan_amount_count', 'loan_amount_max', 'amount_overdue_max', 'max_delay_sum',
        'loan_duration_m_max', 'enquiry_amt_count', 'enquiry_amt_sum'
    )
)
GROUP BY ALL
