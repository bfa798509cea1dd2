-- uses: enquiry_row_features
SELECT date_trunc('month', enquiry_date)::DATE AS month_start, enquiry_type,
    count(*) AS n_enquiries, coalesce(sum(enquiry_amt), 0)::BIGINT AS amount_sum,
    max(enquiry_amt) AS amount_max
FROM enquiry_row_features
WHERE split = 'train' AND enquiry_date IS NOT NULL AND enquiry_type IS NOT NULL
GROUP BY ALL
