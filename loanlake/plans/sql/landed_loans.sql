SELECT * FROM loan_daily WHERE snapshot_date IN (${calendar})
