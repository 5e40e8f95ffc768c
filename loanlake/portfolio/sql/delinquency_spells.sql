WITH loans AS (${known_loans}),
late AS (
    SELECT *, date_diff('month', DATE '2000-01-01', snapshot_date)
        - row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS island
    FROM loans
    WHERE overdue_amt > 0
), spells AS (
    SELECT loan_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, count(*) AS months,
        max(dpd) AS max_dpd, max(overdue_amt) AS peak_overdue
    FROM late
    GROUP BY loan_id, island
)
SELECT spells.loan_id, (row_number() OVER (PARTITION BY spells.loan_id ORDER BY start_date))::INT AS spell_no,
    start_date, end_date, months, max_dpd, peak_overdue,
    CASE WHEN loans.loan_id IS NOT NULL THEN 'cured' WHEN end_date = DATE '2024-12-01' THEN 'open'
         ELSE 'unobserved' END AS outcome
FROM spells LEFT JOIN loans ON loans.loan_id = spells.loan_id AND loans.snapshot_date = end_date + INTERVAL 1 MONTH
