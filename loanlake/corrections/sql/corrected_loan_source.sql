-- The loan source, with the winning corrections in place of their rows.
WITH winners AS (${winning_loan_corrections})
SELECT * FROM loan_daily ANTI JOIN winners USING (loan_id, snapshot_date)
UNION ALL BY NAME
SELECT * EXCLUDE (correction_id, received_at, is_void) FROM winners WHERE NOT is_void
