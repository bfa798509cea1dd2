-- uses: account_stats
SELECT * EXCLUDE (split) FROM account_stats WHERE split = 'train'
