-- uses: labelled_values
WITH variables AS (
    SELECT uid, feature, value FROM labelled_values
    UNION ALL SELECT uid, 'target', target FROM train_flags WHERE target IN (0, 1)
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN round(corr(a.value, b.value), 6) END AS correlation
FROM variables a JOIN variables b ON a.uid = b.uid AND a.feature < b.feature
GROUP BY a.feature, b.feature
