-- uses: feature_values, fill_values
SELECT uid, target, feature, coalesce(value, fill_value) AS value
FROM feature_values JOIN fill_values USING (split, feature)
WHERE split = 'train' AND target IN (0, 1)
