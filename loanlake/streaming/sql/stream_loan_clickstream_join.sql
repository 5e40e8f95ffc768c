SELECT loan_id, customer_id, snapshot_date, dpd, click.snapshot_date IS NOT NULL AS has_clickstream,
    ${zero_filled_clicks}
FROM (${silver_loans}) AS loan LEFT JOIN (${silver_clickstream}) AS click USING (customer_id, snapshot_date)
