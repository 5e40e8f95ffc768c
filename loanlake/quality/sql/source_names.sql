SELECT unnest(['loan_daily', 'customer_clickstream', 'customer_attributes', 'customer_financials']) AS source
