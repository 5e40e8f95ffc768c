WITH raw_loans AS (FROM loan_daily)
SELECT * FROM (${typed_loans})
