SELECT loan_id, snapshot_date, installments_missed, first_missed_date FROM (${all_clean_loans})
