WITH corrected AS (${corrected_loan_source})
SELECT * FROM (WITH loan_daily AS (FROM corrected) SELECT * FROM (${training_set}))
