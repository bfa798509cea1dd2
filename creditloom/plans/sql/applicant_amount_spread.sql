-- uses: cleaned_accounts, enquiry_row_features
SELECT uid, measure, count(*) AS n_values, var_samp(value) AS variance,
    stddev_samp(value) AS std_dev, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, q3 - q1 AS iqr
FROM (
    SELECT split, uid, 'loan_amount' AS measure, loan_amount AS value FROM cleaned_accounts
    UNION ALL SELECT split, uid, 'amount_overdue', amount_overdue FROM cleaned_accounts
    UNION ALL SELECT split, uid, 'enquiry_amt', enquiry_amt FROM enquiry_row_features
)
WHERE split = 'train' AND uid IS NOT NULL AND value IS NOT NULL
GROUP BY uid, measure
