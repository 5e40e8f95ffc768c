SELECT customer_id, snapshot_date, age, ${age_flags} FROM (${silver_attributes})
