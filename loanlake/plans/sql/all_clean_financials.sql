-- Every source row, on any date and with its repeats, cleaned.
WITH raw_financials AS (FROM customer_financials)
SELECT * FROM (${clean_financials})
