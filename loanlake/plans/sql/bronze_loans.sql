SELECT * REPLACE (nullif(loan_id, '') AS loan_id, nullif(customer_id, '') AS customer_id)
FROM (${landed_loans})
