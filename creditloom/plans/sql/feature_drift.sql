-- uses: feature_values
WITH steps AS (
    SELECT feature, round(value, 6) + 0 AS level,
        count(*) FILTER (split = 'train') AS in_train, count(*) FILTER (split = 'test') AS in_test
    FROM feature_values WHERE value IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT feature, abs(
        sum(in_train) OVER so_far / nullif(sum(in_train) OVER (PARTITION BY feature), 0)
        - sum(in_test) OVER so_far / nullif(sum(in_test) OVER (PARTITION BY feature), 0)
    ) AS gap
    FROM steps WINDOW so_far AS (PARTITION BY feature ORDER BY level)
)
FROM (
    SELECT feature,
        count(value) FILTER (split = 'train') AS n_train,
        count(value) FILTER (split = 'test') AS n_test,
        count(*) FILTER (split = 'train' AND value IS NULL) AS train_missing,
        count(*) FILTER (split = 'test' AND value IS NULL) AS test_missing,
        avg(value) FILTER (split = 'train') AS train_mean,
        avg(value) FILTER (split = 'test') AS test_mean
    FROM feature_values GROUP BY feature
)
LEFT JOIN (SELECT feature, max(gap) AS distance FROM gaps GROUP BY feature) USING (feature)
