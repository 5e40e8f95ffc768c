SELECT loan_id, snapshot_date, dpd, coalesce(dpd >= 30, false)::INT AS label FROM (${silver_loans})
