SELECT nullif(customer_id, '') AS customer_id, snapshot_date, nullif(type_of_loan, '') AS type_of_loan,
    CASE WHEN source.type_of_loan != '' THEN trim(source.type_of_loan, ' ') ELSE 'Unknown' END AS cleaned
FROM customer_financials AS source
