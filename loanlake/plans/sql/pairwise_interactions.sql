SELECT loan_id, snapshot_date, COLUMNS('_ratio|cum_paid|late_per_miss') FROM (${feature_rows})
