-- The financial columns in the order of the feature store.
annual_income, monthly_inhand_salary, num_bank_accounts, num_credit_card, interest_rate, num_of_loan,
type_of_loan, delay_from_due_date, payment_behaviour, monthly_balance
