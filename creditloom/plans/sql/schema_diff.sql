-- uses: split_vocabularies
SELECT feature AS column_name, min(split) || '_only' AS side
FROM split_vocabularies
WHERE feature IS NOT NULL
GROUP BY feature
HAVING count(*) = 1
UNION ALL SELECT 'target', 'train_only'
