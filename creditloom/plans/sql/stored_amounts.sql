-- uses: checked_accounts, checked_enquiries
SELECT split, kind, measure, CASE WHEN isfinite(value) THEN value END AS value
FROM (
    SELECT split, 'accounts' AS kind, 'loan_amount' AS measure, loan_amount AS value
    FROM checked_accounts
    UNION ALL SELECT split, 'accounts', 'amount_overdue', amount_overdue FROM checked_accounts
    UNION ALL SELECT split, 'enquiries', 'enquiry_amt', enquiry_amt FROM checked_enquiries
)
