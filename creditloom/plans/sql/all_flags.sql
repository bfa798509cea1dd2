SELECT 'train' AS split, uid, name_contract_type, target FROM train_flags
UNION ALL SELECT 'test', uid, name_contract_type, NULL FROM test_flags
