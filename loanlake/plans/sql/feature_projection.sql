SELECT loan.loan_id, loan.customer_id, loan.snapshot_date, loan_start_date, tenure, installment_num, loan_amt,
    due_amt, paid_amt, overdue_amt, balance, mob, installments_missed, dpd,
    ${zero_filled_clicks},
    age, occupation, ${financial_columns}
FROM (${silver_loans}) AS loan
LEFT JOIN (${silver_clickstream}) AS click
    ON click.customer_id = loan.customer_id AND click.snapshot_date = loan.snapshot_date
ASOF LEFT JOIN (${silver_attributes}) AS attribute
    ON attribute.customer_id = loan.customer_id AND attribute.snapshot_date <= loan.snapshot_date
ASOF LEFT JOIN (${silver_financials}) AS financial
    ON financial.customer_id = loan.customer_id AND financial.snapshot_date <= loan.snapshot_date
