-- uses: cleaned_accounts, enquiry_row_features, joined_applicants
WITH entries AS (
    SELECT split, uid, row_id, unnest([1, 2]) AS field,
        unnest([credit_type, open_date::VARCHAR]) AS value
    FROM cleaned_accounts
    UNION ALL
    SELECT split, uid, row_id, unnest([3, 4]), unnest([enquiry_type, enquiry_date::VARCHAR])
    FROM enquiry_row_features
), firsts AS (
    SELECT split, uid, field, value, min(row_id) AS seen FROM entries GROUP BY ALL
)
SELECT uid,
    coalesce(string_agg(value, '|' ORDER BY seen) FILTER (field = 1), '') AS credit_type_unique,
    coalesce(string_agg(value, '|' ORDER BY seen) FILTER (field = 2), '') AS open_date_unique,
    coalesce(string_agg(value, '|' ORDER BY seen) FILTER (field = 3), '') AS enquiry_type_unique,
    coalesce(string_agg(value, '|' ORDER BY seen) FILTER (field = 4), '') AS enquiry_date_unique
FROM joined_applicants LEFT JOIN firsts USING (split, uid)
WHERE split = 'train'
GROUP BY uid
