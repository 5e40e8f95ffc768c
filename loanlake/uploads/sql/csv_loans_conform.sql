SELECT file_id, line_no,
    cell['loan_id'].text AS loan_id,
    cell['customer_id'].text AS customer_id,
    cell['loan_start_date'].date AS loan_start_date,
    cell['tenure'].int AS tenure,
    cell['installment_num'].int AS installment_num,
    cell['loan_amt'].float AS loan_amt,
    cell['due_amt'].float AS due_amt,
    cell['paid_amt'].float AS paid_amt,
    cell['overdue_amt'].float AS overdue_amt,
    cell['balance'].float AS balance,
    cell['snapshot_date'].date AS snapshot_date,
    (list_count([cell[name].text FOR name IN ['loan_start_date', 'tenure', 'installment_num', 'loan_amt', 'due_amt',
                                              'paid_amt', 'overdue_amt', 'balance', 'snapshot_date']])
        - list_count([loan_start_date, snapshot_date])
        - list_count([tenure, installment_num])
        - list_count([loan_amt, due_amt, paid_amt, overdue_amt, balance]))::INT AS unreadable
FROM (${upload_records})
WHERE feed = 'loans'
