SELECT opened.loan_id, opened.customer_id, opened.snapshot_date AS feature_date, outcome.snapshot_date AS label_date,
    tenure, loan_amt, COLUMNS('^fe_'), age, occupation, ${financial_columns}, COLUMNS('^(loan_type|age_bin)_'),
    label, label_def
FROM (${feature_rows}) AS opened
JOIN (${gold_label_store}) AS outcome
    ON outcome.loan_id = opened.loan_id AND outcome.customer_id = opened.customer_id
    AND outcome.snapshot_date = opened.snapshot_date + INTERVAL 6 MONTH
WHERE opened.mob = 0
