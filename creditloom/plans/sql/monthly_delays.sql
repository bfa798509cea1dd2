-- uses: cleaned_accounts
SELECT row_id, generate_subscripts(delays, 1)::INT AS month_no, uid, credit_type,
    unnest(delays) AS delay_days
FROM cleaned_accounts
WHERE split = 'train'
