-- The rows of raw_loans with 32-bit amounts.
SELECT * REPLACE (
    nullif(loan_id, '') AS loan_id,
    nullif(customer_id, '') AS customer_id,
    loan_amt::FLOAT AS loan_amt,
    due_amt::FLOAT AS due_amt,
    paid_amt::FLOAT AS paid_amt,
    overdue_amt::FLOAT AS overdue_amt,
    balance::FLOAT AS balance
)
FROM raw_loans
