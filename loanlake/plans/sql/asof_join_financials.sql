SELECT loan_id, loan.customer_id, loan.snapshot_date, version.snapshot_date AS financials_date, ${financial_columns}
FROM (${silver_loans}) AS loan
ASOF LEFT JOIN (${silver_financials}) AS version
    ON version.customer_id = loan.customer_id AND version.snapshot_date <= loan.snapshot_date
