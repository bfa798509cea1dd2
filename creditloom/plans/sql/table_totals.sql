-- uses: stored_amounts
SELECT split || '_' || kind AS table_name, measure AS column_name, count(*) AS n_rows,
    count(value) AS n_values, coalesce(sum(value), 0) AS total, avg(value) AS mean
FROM (FROM stored_amounts UNION ALL SELECT 'train', 'flags', 'target', target FROM train_flags)
GROUP BY ALL
