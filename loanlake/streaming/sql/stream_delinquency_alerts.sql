SELECT DISTINCT ON (loan_id, threshold) loan_id, threshold, snapshot_date AS alert_date, dpd
FROM (${all_clean_loans}) JOIN (VALUES (30), (60), (90)) AS thresholds(threshold) ON dpd >= threshold
WHERE loan_id IS NOT NULL AND snapshot_date IS NOT NULL
ORDER BY snapshot_date, dpd DESC
