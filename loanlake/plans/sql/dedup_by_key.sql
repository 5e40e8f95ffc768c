SELECT DISTINCT ON (loan_id, snapshot_date) *, count(*) OVER (PARTITION BY loan_id, snapshot_date) AS source_rows
FROM loan_daily
ORDER BY ALL NULLS FIRST
