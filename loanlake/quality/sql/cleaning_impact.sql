WITH raw_attributes AS (${landed_attributes}),
raw_financials AS (${landed_financials}),
financials AS (${read_financials}),
readings(column_name, snapshot_date, text, number, in_range, was_stripped) AS (
    SELECT 'age', snapshot_date, age, age_read::DOUBLE, age_read BETWEEN 0 AND 120, false FROM (${read_attributes})
    UNION ALL SELECT 'annual_income', snapshot_date, annual_income, annual_income_read,
        annual_income_read BETWEEN 0 AND 10000000, regexp_matches(annual_income, '[^0-9.]') FROM financials
    UNION ALL SELECT 'num_of_loan', snapshot_date, num_of_loan, num_of_loan_read,
        true, regexp_matches(num_of_loan, '[^0-9]') FROM financials
    UNION ALL SELECT 'monthly_balance', snapshot_date, monthly_balance, monthly_balance_read,
        monthly_balance_read >= 0, false FROM financials
    UNION ALL SELECT 'interest_rate', snapshot_date, interest_rate::VARCHAR, interest_rate,
        interest_rate::FLOAT BETWEEN 0 AND 100, false FROM financials
    UNION ALL SELECT 'num_bank_accounts', snapshot_date, num_bank_accounts::VARCHAR, num_bank_accounts,
        num_bank_accounts BETWEEN 0 AND 100, false FROM financials
    UNION ALL SELECT 'delay_from_due_date', snapshot_date, delay_from_due_date::VARCHAR, delay_from_due_date,
        delay_from_due_date >= 0, false FROM financials
)
SELECT column_name, snapshot_date,
    count(*) FILTER (coalesce(text, '') = '') AS missing,
    count(*) FILTER (text != '' AND number IS NULL) AS unreadable,
    count(number) FILTER (NOT in_range) AS out_of_range,
    count(number) FILTER (in_range) AS kept,
    count(number) FILTER (in_range AND was_stripped) AS stripped
FROM readings
GROUP BY ALL
