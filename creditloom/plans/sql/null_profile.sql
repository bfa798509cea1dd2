-- uses: fill_values, joined_applicants
FROM (
    SELECT split, unnest(['merged', 'zero_filled', 'mean_filled']) AS stage,
        feature AS column_name,
        unnest([n_missing, if(two_valued, 0, n_missing), if(fill_value IS NULL, n_missing, 0)])
            AS n_null
    FROM fill_values
    UNION ALL
    SELECT split, unnest(['merged', 'zero_filled', 'mean_filled']), column_name, n_null
    FROM (
        SELECT split, count(*) - count(COLUMNS('_date_m(ax|in)$|^name_contract_type$|^target$'))
        FROM joined_applicants
        GROUP BY split
    ) UNPIVOT (n_null FOR column_name IN (COLUMNS(* EXCLUDE (split))))
    WHERE split = 'train' OR column_name <> 'target'
)
WHERE n_null > 0
