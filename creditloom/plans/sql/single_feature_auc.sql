-- uses: numeric_values
SELECT feature, count(value) FILTER (target = 1) AS n_positive,
    count(value) FILTER (target = 0) AS n_negative,
    (sum(mid_rank) FILTER (target = 1 AND value IS NOT NULL) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM numeric_values
    WHERE split = 'train' AND target IN (0, 1)
    WINDOW ascending AS (PARTITION BY feature ORDER BY round(value, 6) NULLS LAST)
)
GROUP BY feature
