SELECT loan_id, snapshot_date, pay_ratio, bal_ratio, ovd_ratio, late_per_miss FROM (${feature_rows})
