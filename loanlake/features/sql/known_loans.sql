-- The silver rows that have a loan id.
SELECT * FROM (${silver_loans}) WHERE loan_id IS NOT NULL
