-- uses: account_profile, enquiry_profile, all_flags
SELECT *
FROM account_profile
FULL JOIN enquiry_profile USING (split, uid)
FULL JOIN all_flags USING (split, uid)
