-- uses: clean_accounts, all_flags
SELECT split, 'accounts' AS kind, * EXCLUDE (split) FROM clean_accounts
UNION ALL BY NAME SELECT 'train' AS split, 'enquiries' AS kind, * FROM train_enquiries
UNION ALL BY NAME SELECT 'test' AS split, 'enquiries' AS kind, * FROM test_enquiries
UNION ALL BY NAME SELECT 'flags' AS kind, * FROM all_flags
