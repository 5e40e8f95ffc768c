-- The training set with one column per clickstream feature and per product.
SELECT * FROM (${feature_rows}) JOIN (${gold_label_store}) USING (loan_id, customer_id, snapshot_date)
