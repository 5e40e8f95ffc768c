SELECT * FROM customer_clickstream WHERE snapshot_date IN (${calendar})
