-- Every numeric column of the feature store as a double.
COLUMNS(* EXCLUDE (
    loan_id, customer_id, snapshot_date, loan_start_date, occupation, type_of_loan, payment_behaviour
))::DOUBLE
