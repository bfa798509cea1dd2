-- uses: all_flags
SELECT split, uid, name_contract_type,
    (name_contract_type IS NOT DISTINCT FROM 'Revolving loans')::INT AS is_revolving
FROM all_flags
