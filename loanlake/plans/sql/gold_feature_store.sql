SELECT loan_id, customer_id, snapshot_date, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt,
    overdue_amt, balance, mob, installments_missed, dpd,
    list_value(*COLUMNS('^fe_')) AS fe_values,
    age, occupation, ${financial_columns}, COLUMNS('^(loan_type|age_bin)_'),
    pay_ratio, bal_ratio, ovd_ratio, cum_paid, late_per_miss,
    list_value(*COLUMNS('_x_')) AS products
FROM (${feature_rows})
