WITH loans AS (${known_loans}),
first_rows AS (
    SELECT DISTINCT ON (loan_id) loan_id, tenure, snapshot_date AS first_date, loan_start_date
    FROM loans
    ORDER BY snapshot_date
), lives AS (
    SELECT first_rows.tenure, min(snapshot_date) FILTER (dpd >= 90) AS default_date,
        date_diff('month', first_date, coalesce(default_date, max(snapshot_date)))::INT AS month_no
    FROM first_rows JOIN loans USING (loan_id)
    WHERE first_date = first_rows.loan_start_date
    GROUP BY loan_id, first_rows.tenure, first_date
), endings AS (
    SELECT tenure, month_no, (sum(count(*)) OVER (PARTITION BY tenure ORDER BY month_no DESC))::BIGINT AS at_risk,
        count(default_date) AS defaults, count(*) FILTER (default_date IS NULL) AS censored
    FROM lives
    GROUP BY tenure, month_no
)
SELECT *, product(1 - defaults / at_risk) OVER (PARTITION BY tenure ORDER BY month_no) AS survival FROM endings
