SELECT loan_id, customer_id, coalesce(dpd >= 30, false)::INT AS label, '30dpd_6mob' AS label_def, snapshot_date
FROM (${silver_loans})
WHERE mob = 6
