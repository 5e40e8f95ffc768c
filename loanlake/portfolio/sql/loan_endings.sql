WITH loans AS (${known_loans}),
last_rows AS (
    SELECT DISTINCT ON (loan_id) * FROM loans ORDER BY snapshot_date DESC
), book AS (
    SELECT snapshot_date, count(*) AS size FROM loans GROUP BY ALL
)
SELECT snapshot_date,
    CASE WHEN balance <= 0.5 THEN CASE WHEN mob >= tenure THEN 'matured' ELSE 'repaid_early' END
         WHEN overdue_amt > 0 THEN 'left_in_arrears' ELSE 'unexplained' END AS ending,
    count(*) AS loans, sum(balance::DOUBLE) AS balance_left, count(*) / any_value(size) AS share
FROM last_rows JOIN book USING (snapshot_date)
WHERE snapshot_date < DATE '2024-12-01'
GROUP BY ALL
