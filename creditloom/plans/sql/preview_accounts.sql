-- uses: clean_accounts
SELECT split, (row_number() OVER (PARTITION BY split ORDER BY row_id))::INT AS line_no,
    * EXCLUDE (split)
FROM clean_accounts
QUALIFY line_no <= 10
