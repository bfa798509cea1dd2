-- uses: typed_records
SELECT split, uid, min(kind) || '_only' AS side, count(*) AS n_records
FROM typed_records
WHERE uid IS NOT NULL
GROUP BY split, uid
HAVING count(DISTINCT kind) = 1
