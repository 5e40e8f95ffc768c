SELECT DISTINCT ON (loan_id, snapshot_date) *
FROM loan_corrections
WHERE loan_id != '' AND snapshot_date IN (${calendar})
ORDER BY received_at DESC, correction_id DESC
