WITH raw_clickstream AS (FROM customer_clickstream)
SELECT * FROM (${clean_clickstream})
