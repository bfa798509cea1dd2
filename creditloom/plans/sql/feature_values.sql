-- uses: numeric_values, joined_applicants, type_vocabulary, types_held
SELECT split, uid, target, feature, value FROM numeric_values
UNION ALL
SELECT split, uid, target, feature,
    CASE WHEN has_profile THEN coalesce(list_contains(features, feature), false)::DOUBLE END
FROM (
    SELECT split, uid, target, unnest(['accounts', 'enquiries']) AS kind,
        unnest([credit_types IS NOT NULL, enquiry_types IS NOT NULL]) AS has_profile
    FROM joined_applicants
)
JOIN type_vocabulary USING (kind)
LEFT JOIN types_held USING (split, uid, kind)
WHERE sort_no > 0
