SELECT loan_id, customer_id, snapshot_date, clickstream_date,
    ${zero_filled_clicks}
FROM (${left_join_clickstream})
