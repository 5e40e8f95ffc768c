SELECT 'loan_daily' AS source, * FROM (
    WITH source_rows AS (SELECT * RENAME (loan_id AS key_id) FROM loan_daily) FROM (${repeated_keys})
)
UNION ALL SELECT 'customer_clickstream', * FROM (
    WITH source_rows AS (SELECT * RENAME (customer_id AS key_id) FROM customer_clickstream) FROM (${repeated_keys})
)
UNION ALL SELECT 'customer_attributes', * FROM (
    WITH source_rows AS (SELECT * RENAME (customer_id AS key_id) FROM customer_attributes) FROM (${repeated_keys})
)
UNION ALL SELECT 'customer_financials', * FROM (
    WITH source_rows AS (SELECT * RENAME (customer_id AS key_id) FROM customer_financials) FROM (${repeated_keys})
)
