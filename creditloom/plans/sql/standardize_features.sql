-- uses: labelled_values
SELECT uid, feature,
    CASE
        WHEN min(value) OVER own = max(value) OVER own THEN 0
        ELSE round((value - avg(value) OVER own) / stddev_pop(value) OVER own, 6)
    END AS scaled
FROM labelled_values
WINDOW own AS (PARTITION BY feature)
