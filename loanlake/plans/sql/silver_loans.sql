WITH raw_loans AS (${landed_loans})
SELECT DISTINCT ON (loan_id, snapshot_date) *
FROM (${clean_loans})
ORDER BY ALL NULLS FIRST
