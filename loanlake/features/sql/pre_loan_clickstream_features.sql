SELECT loan_id, loan.customer_id, loan_start_date, count(click.snapshot_date) AS months_seen,
    max(click.snapshot_date) AS last_seen_date,
    avg(CASE WHEN NOT isnan(COLUMNS('^fe_.*')) THEN COLUMNS('^fe_.*')::DOUBLE END) AS "\0_mean"
FROM (${known_loans}) AS loan
LEFT JOIN (${silver_clickstream}) AS click
    ON click.customer_id = loan.customer_id
    AND click.snapshot_date >= loan_start_date - INTERVAL 6 MONTH AND click.snapshot_date < loan_start_date
WHERE loan.snapshot_date = loan_start_date
GROUP BY loan_id, loan.customer_id, loan_start_date
