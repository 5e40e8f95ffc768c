SELECT customer_id, snapshot_date, type_of_loan, string_split(replace(type_of_loan, ' and ', ','), ',') AS pieces
FROM (${silver_financials})
