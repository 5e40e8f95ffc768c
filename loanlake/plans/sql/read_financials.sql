-- Every row of raw_financials with the numbers that its text spells, before the range checks.
WITH cast_text AS (
    SELECT *,
        try_cast(regexp_replace(annual_income, '[^0-9.]', '', 'g') AS FLOAT) AS income,
        CASE WHEN regexp_full_match(monthly_balance, ${decimal_pattern})
             THEN try_cast(monthly_balance AS FLOAT) END AS money_left
    FROM raw_financials
)
SELECT * EXCLUDE (income, money_left),
    CASE WHEN isfinite(income) THEN income END AS annual_income_read,
    try_cast(regexp_replace(num_of_loan, '[^0-9]', '', 'g') AS INT) AS num_of_loan_read,
    CASE WHEN isfinite(money_left) THEN money_left END AS monthly_balance_read
FROM cast_text
