-- uses: typed_records, type_vocabulary
SELECT split, kind, row_id, uid, type_name,
    coalesce(array_to_string([if(kept = type_name, '1', '0') FOR kept IN kept_types], ''), '')
        AS indicators
FROM typed_records
LEFT JOIN (
    SELECT kind, list(type_name ORDER BY sort_no) AS kept_types
    FROM type_vocabulary WHERE sort_no > 0 GROUP BY kind
) USING (kind)
