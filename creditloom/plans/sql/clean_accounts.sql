-- uses: cleaned_accounts
SELECT * EXCLUDE (delays), delays::VARCHAR AS payment_hist FROM cleaned_accounts
