WITH raw_financials AS (FROM customer_financials)
SELECT customer_id, snapshot_date, annual_income, annual_income_read AS parsed FROM (${read_financials})
