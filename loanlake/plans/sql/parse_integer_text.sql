WITH raw_financials AS (FROM customer_financials)
SELECT customer_id, snapshot_date, num_of_loan, num_of_loan_read AS parsed FROM (${read_financials})
