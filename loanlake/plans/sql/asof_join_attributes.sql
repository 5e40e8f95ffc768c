SELECT loan_id, loan.customer_id, loan.snapshot_date, version.snapshot_date AS attributes_date, age, occupation
FROM (${silver_loans}) AS loan
ASOF LEFT JOIN (${silver_attributes}) AS version
    ON version.customer_id = loan.customer_id AND version.snapshot_date <= loan.snapshot_date
