-- uses: feature_values, fill_values
SELECT split, uid, feature, coalesce(v.value, fill_value) AS value,
    v.value IS NULL AS was_missing, target
FROM feature_values v JOIN fill_values USING (split, feature)
