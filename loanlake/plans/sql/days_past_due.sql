SELECT loan_id, snapshot_date, overdue_amt, first_missed_date, dpd FROM (${all_clean_loans})
