SELECT loan_id, loan.customer_id, loan.snapshot_date, click.snapshot_date AS clickstream_date, COLUMNS('^fe_')
FROM (${silver_loans}) AS loan
LEFT JOIN (${silver_clickstream}) AS click
    ON click.customer_id = loan.customer_id AND click.snapshot_date = loan.snapshot_date
