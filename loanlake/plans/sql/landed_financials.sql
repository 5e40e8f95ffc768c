SELECT * FROM customer_financials WHERE snapshot_date IN (${calendar})
