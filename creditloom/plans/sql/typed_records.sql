-- uses: cleaned_accounts, enquiry_row_features
SELECT split, 'accounts' AS kind, row_id, uid, credit_type AS type_name, 'c_' AS prefix
FROM cleaned_accounts
UNION ALL SELECT split, 'enquiries', row_id, uid, enquiry_type, 'e_' FROM enquiry_row_features
