-- uses: cleaned_accounts
SELECT credit_type,
    (row_number() OVER (PARTITION BY credit_type ORDER BY overdue_total DESC, uid))::INT AS place,
    uid, n_accounts, overdue_total, name_contract_type, target
FROM (
    SELECT credit_type, uid, count(*) AS n_accounts, round(sum(amount_overdue), 3) AS overdue_total
    FROM cleaned_accounts
    WHERE split = 'train' AND uid IS NOT NULL AND credit_type IS NOT NULL AND amount_overdue > 0
    GROUP BY credit_type, uid
)
LEFT JOIN train_flags USING (uid)
QUALIFY place <= 10
