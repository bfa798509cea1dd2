-- uses: checked_accounts, checked_enquiries, all_flags
SELECT split, in_accounts IS NOT NULL AS has_accounts, in_enquiries IS NOT NULL AS has_enquiries,
    in_flags IS NOT NULL AS has_flag, count(*) AS n_applicants,
    count(*) FILTER (target IN (0, 1)) AS n_labelled, count(*) FILTER (target = 1) AS n_defaults
FROM (SELECT DISTINCT split, uid, true AS in_accounts FROM checked_accounts)
FULL JOIN (SELECT DISTINCT split, uid, true AS in_enquiries FROM checked_enquiries)
    USING (split, uid)
FULL JOIN (SELECT *, true AS in_flags FROM all_flags) USING (split, uid)
WHERE uid IS NOT NULL
GROUP BY ALL
