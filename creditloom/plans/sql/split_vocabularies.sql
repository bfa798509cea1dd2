-- uses: typed_records
SELECT split, kind, type_name,
    (row_number() OVER (PARTITION BY split, kind ORDER BY type_name) - 1)::INT AS sort_no,
    count(*) AS n_records,
    CASE WHEN sort_no > 0 THEN prefix || type_name || '_max' END AS feature
FROM typed_records
WHERE type_name IS NOT NULL
GROUP BY split, kind, prefix, type_name
