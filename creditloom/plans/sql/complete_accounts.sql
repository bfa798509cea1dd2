SELECT *
FROM train_accounts
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(loan_amount) AND NOT isnan(amount_overdue)
