-- Every source row, on any date and with its repeats, cleaned.
WITH raw_loans AS (FROM loan_daily)
SELECT * FROM (${clean_loans})
