WITH loans AS (
    SELECT *, min(snapshot_date) FILTER (dpd >= 30) OVER (PARTITION BY loan_id) AS first_bad_date FROM (${known_loans})
)
SELECT date_trunc('month', loan_start_date)::DATE AS vintage, mob, count(*) AS loans,
    count(*) FILTER (dpd >= 30) AS bad_loans,
    count(*) FILTER (first_bad_date <= snapshot_date) AS ever_bad_loans,
    bad_loans / count(*) AS bad_rate,
    ever_bad_loans / count(*) AS ever_bad_rate
FROM loans
WHERE loan_start_date IS NOT NULL
GROUP BY vintage, mob
