WITH late AS (
    SELECT DISTINCT ON (correction_id) * EXCLUDE (correction_id, received_at, is_void)
    FROM loan_corrections ANTI JOIN loan_daily USING (loan_id, snapshot_date)
    WHERE NOT is_void AND loan_id != ''
), enlarged AS (
    FROM loan_daily UNION ALL BY NAME FROM late
), rebuilt AS (
    WITH loan_daily AS (FROM enlarged) SELECT * FROM (${silver_loans})
), counted AS (
    SELECT snapshot_date,
        (SELECT count(*) FROM late WHERE late.snapshot_date = month.snapshot_date) AS late_rows,
        (SELECT count(*) FROM enlarged WHERE enlarged.snapshot_date = month.snapshot_date) AS bronze_rows,
        count(rebuilt.snapshot_date) AS silver_rows,
        count(*) FILTER (mob = 6) AS label_rows,
        count(*) FILTER (mob = 6 AND dpd >= 30) AS defaults
    FROM (${calendar}) AS month LEFT JOIN rebuilt USING (snapshot_date)
    GROUP BY month.snapshot_date
)
SELECT snapshot_date, late_rows, late_rows > 0 AS rerun, bronze_rows, silver_rows, label_rows, defaults FROM counted
