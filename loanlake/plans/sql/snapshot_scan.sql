SELECT * FROM (${silver_loans}) WHERE snapshot_date = DATE '2024-12-01'
