SELECT DISTINCT ON (loan_id, loan.snapshot_date) loan_id, loan.customer_id, loan.snapshot_date,
    click.snapshot_date AS clickstream_date, ${zero_filled_clicks}
FROM (${silver_loans}) AS loan
LEFT JOIN (${silver_clickstream}) AS click
    ON click.customer_id = loan.customer_id
    AND click.snapshot_date BETWEEN loan.snapshot_date - INTERVAL 3 MONTH AND loan.snapshot_date
ORDER BY click.snapshot_date DESC
