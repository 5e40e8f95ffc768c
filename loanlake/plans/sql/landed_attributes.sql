SELECT * FROM customer_attributes WHERE snapshot_date IN (${calendar})
