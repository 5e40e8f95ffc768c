SELECT * FROM (${training_set}) WHERE snapshot_date = DATE '2024-12-01'
