SELECT * FROM (${silver_loans}) QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date DESC) = 1
