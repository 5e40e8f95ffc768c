-- Every row of raw_financials, cleaned. Columns that the source does not have pass through.
SELECT * EXCLUDE (annual_income_read, num_of_loan_read, monthly_balance_read, other_debt) REPLACE (
    nullif(customer_id, '') AS customer_id,
    coalesce(trim(nullif(type_of_loan, ''), ' '), 'Unknown') AS type_of_loan,
    CASE WHEN annual_income_read BETWEEN 0 AND 10000000 THEN annual_income_read END AS annual_income,
    monthly_inhand_salary::FLOAT AS monthly_inhand_salary,
    CASE WHEN num_bank_accounts BETWEEN 0 AND 100 THEN num_bank_accounts END AS num_bank_accounts,
    CASE WHEN interest_rate::FLOAT BETWEEN 0 AND 100 THEN interest_rate::FLOAT END AS interest_rate,
    num_of_loan_read AS num_of_loan,
    CASE WHEN delay_from_due_date >= 0 THEN delay_from_due_date::FLOAT END AS delay_from_due_date,
    CASE WHEN payment_behaviour != ''
         THEN coalesce(nullif(trim(regexp_replace(payment_behaviour, '[^A-Za-z\s\x0B]', ' ', 'g'), ' '), ''), 'Unknown')
    END AS payment_behaviour,
    CASE WHEN monthly_balance_read >= 0 THEN monthly_balance_read END AS monthly_balance
)
FROM (${read_financials})
