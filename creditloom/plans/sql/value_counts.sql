-- uses: checked_accounts, checked_enquiries, all_flags
SELECT table_name, column_name, value, count(*) AS n_rows,
    (row_number() OVER (PARTITION BY table_name, column_name ORDER BY n_rows DESC, value))::INT
        AS place
FROM (
    SELECT split || '_accounts', 'credit_type', credit_type FROM checked_accounts
    UNION ALL SELECT split || '_enquiries', 'enquiry_type', enquiry_type FROM checked_enquiries
    UNION ALL SELECT split || '_flags', 'name_contract_type', name_contract_type FROM all_flags
    UNION ALL SELECT 'train_flags', 'target', target::VARCHAR FROM train_flags
) AS cells(table_name, column_name, value)
WHERE value IS NOT NULL
GROUP BY table_name, column_name, value
