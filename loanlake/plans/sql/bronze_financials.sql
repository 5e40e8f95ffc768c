SELECT * REPLACE (
    nullif(customer_id, '') AS customer_id,
    nullif(type_of_loan, '') AS type_of_loan,
    nullif(annual_income, '') AS annual_income,
    nullif(num_of_loan, '') AS num_of_loan,
    nullif(payment_behaviour, '') AS payment_behaviour,
    nullif(monthly_balance, '') AS monthly_balance,
    nullif(other_debt, '') AS other_debt
)
FROM (${landed_financials})
