-- uses: typed_records, type_vocabulary
SELECT split, uid, kind, string_agg(DISTINCT type_name, '|' ORDER BY type_name) AS types,
    list(DISTINCT feature) AS features
FROM typed_records JOIN type_vocabulary USING (kind, type_name)
WHERE sort_no > 0
GROUP BY split, uid, kind
