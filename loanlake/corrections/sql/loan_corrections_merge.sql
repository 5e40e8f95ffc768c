WITH winners AS (${winning_loan_corrections}),
restated AS (
    WITH raw_loans AS (SELECT * EXCLUDE (received_at, is_void) FROM winners WHERE NOT is_void)
    SELECT * FROM (${clean_loans})
)
SELECT * FROM (${silver_loans}) ANTI JOIN winners USING (loan_id, snapshot_date)
UNION ALL BY NAME
SELECT * FROM restated
