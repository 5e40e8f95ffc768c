-- Every source row, on any date and with its repeats, cleaned.
WITH raw_attributes AS (FROM customer_attributes)
SELECT * FROM (${clean_attributes})
