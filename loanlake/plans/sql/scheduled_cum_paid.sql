SELECT loan_id, snapshot_date, installment_num, due_amt, cum_paid FROM (${feature_rows})
