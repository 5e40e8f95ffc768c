SELECT * FROM (${gold_feature_store}) JOIN (${gold_label_store}) USING (loan_id, customer_id, snapshot_date)
