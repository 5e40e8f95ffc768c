-- The ids and date of every row of the four sources.
SELECT 'loan_daily' AS source, loan_id AS key_id, customer_id, snapshot_date FROM loan_daily
UNION ALL SELECT 'customer_clickstream', customer_id, customer_id, snapshot_date FROM customer_clickstream
UNION ALL SELECT 'customer_attributes', customer_id, customer_id, snapshot_date FROM customer_attributes
UNION ALL SELECT 'customer_financials', customer_id, customer_id, snapshot_date FROM customer_financials
