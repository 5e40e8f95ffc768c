SELECT customer_id, snapshot_date, type_of_loan, ${loan_type_flags} FROM (${split_loan_types})
