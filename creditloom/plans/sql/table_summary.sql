WITH cells(table_name, column_name, value) AS (
    SELECT 'train_accounts' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM train_accounts) ON COLUMNS(*))
    UNION ALL
    SELECT 'test_accounts' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM test_accounts) ON COLUMNS(*))
    UNION ALL
    SELECT 'train_enquiries' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM train_enquiries) ON COLUMNS(*))
    UNION ALL
    SELECT 'test_enquiries' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM test_enquiries) ON COLUMNS(*))
    UNION ALL
    SELECT 'train_flags' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM train_flags) ON COLUMNS(*))
    UNION ALL
    SELECT 'test_flags' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM test_flags) ON COLUMNS(*))
), sizes(table_name, n_rows) AS (
    SELECT 'train_accounts', count(*) FROM train_accounts
    UNION ALL SELECT 'test_accounts', count(*) FROM test_accounts
    UNION ALL SELECT 'train_enquiries', count(*) FROM train_enquiries
    UNION ALL SELECT 'test_enquiries', count(*) FROM test_enquiries
    UNION ALL SELECT 'train_flags', count(*) FROM train_flags
    UNION ALL SELECT 'test_flags', count(*) FROM test_flags
), present AS (
    SELECT table_name, column_name, column_index, data_type, n_rows,
        CASE
            WHEN data_type <> 'DOUBLE' THEN value
            WHEN NOT isnan(value::DOUBLE) THEN (value::DOUBLE + 0.0)::VARCHAR
        END AS value
    FROM duckdb_columns() JOIN sizes USING (table_name)
    LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, column_index AS column_no,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END
        AS data_type,
    data_type <> 'VARCHAR' AS is_numeric, n_rows, count(value) AS n_filled,
    count(DISTINCT value) AS n_distinct, n_distinct = 2 AS two_valued
FROM present
GROUP BY table_name, column_name, column_index, data_type, n_rows
