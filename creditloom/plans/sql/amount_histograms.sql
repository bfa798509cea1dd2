-- uses: stored_amounts
WITH edges AS (
    SELECT (unnest(['1', '2', '5']) || 'e' || range)::DOUBLE AS edge FROM range(308)
    UNION ALL SELECT 0
)
SELECT split, measure, coalesce(edge, -1) AS bin_from, count(*) AS n_values,
    n_values / sum(n_values) OVER (PARTITION BY split, measure) AS share
FROM stored_amounts ASOF LEFT JOIN edges ON value >= edge
WHERE value IS NOT NULL
GROUP BY split, measure, bin_from
