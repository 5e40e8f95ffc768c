SELECT loan_id, snapshot_date, installment_num, mob FROM (${all_clean_loans})
