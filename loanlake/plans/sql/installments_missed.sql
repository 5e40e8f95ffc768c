SELECT loan_id, snapshot_date, overdue_amt, due_amt, installments_missed FROM (${all_clean_loans})
