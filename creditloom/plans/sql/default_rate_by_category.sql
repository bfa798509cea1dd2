SELECT dimension, category, count(*) AS n_applicants, sum(target)::BIGINT AS n_defaults,
    avg(target) AS default_rate
FROM (
    SELECT uid, 'name_contract_type', name_contract_type FROM train_flags
    UNION SELECT uid, 'credit_type', credit_type FROM train_accounts
    UNION SELECT uid, 'enquiry_type', enquiry_type FROM train_enquiries
) AS memberships(uid, dimension, category)
JOIN train_flags USING (uid)
WHERE category IS NOT NULL AND target IN (0, 1)
GROUP BY dimension, category
