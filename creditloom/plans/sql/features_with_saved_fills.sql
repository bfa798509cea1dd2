-- uses: feature_values, fill_values
SELECT uid, feature, coalesce(v.value, fill_value) AS value, v.value IS NULL AS was_missing
FROM feature_values v JOIN fill_values fills USING (feature)
WHERE v.split = 'test' AND fills.split = 'train'
