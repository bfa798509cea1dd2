-- uses: account_profile
SELECT *
FROM account_profile
JOIN (
    SELECT split, uid, count(*)::INT AS n_null
    FROM (SELECT split, uid, COLUMNS(* EXCLUDE (split, uid)) IS NULL FROM account_profile)
        UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (split, uid))))
    WHERE is_null
    GROUP BY split, uid
) USING (split, uid)
