SELECT customer_id, snapshot_date, annual_income, num_bank_accounts, interest_rate, delay_from_due_date, monthly_balance
FROM (${all_clean_financials})
