-- uses: fill_values
SELECT stage, count(DISTINCT feature)::INT AS n_features, 'target' AS train_only, '' AS test_only,
    sum(if(split = 'train', n_null, 0))::BIGINT AS train_nulls,
    sum(if(split = 'test', n_null, 0))::BIGINT AS test_nulls,
    train_nulls + test_nulls = 0 AS passed
FROM (
    SELECT split, feature, unnest(['merged', 'filled']) AS stage,
        unnest([n_missing, if(fill_value IS NULL, n_missing, 0)]) AS n_null
    FROM fill_values
)
GROUP BY stage
