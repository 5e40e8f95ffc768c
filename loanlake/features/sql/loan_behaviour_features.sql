WITH loans AS (${known_loans}),
pairs AS (
    SELECT loan_id, present.snapshot_date, date_diff('month', past.snapshot_date, present.snapshot_date) AS months_ago,
        past.paid_amt::DOUBLE AS paid_amt, past.due_amt::DOUBLE AS due_amt, past.overdue_amt, past.dpd
    FROM loans AS present JOIN loans AS past USING (loan_id)
    WHERE past.snapshot_date <= present.snapshot_date
)
SELECT loan_id, snapshot_date,
    sum(paid_amt) AS paid_to_date,
    max(dpd) FILTER (months_ago < 3) AS max_dpd_3m,
    max(dpd) FILTER (months_ago < 6) AS max_dpd_6m,
    count(*) FILTER (months_ago < 6 AND overdue_amt > 0) AS late_months_6m,
    sum(paid_amt) FILTER (months_ago < 3) / greatest(sum(due_amt) FILTER (months_ago < 3), 1) AS pay_ratio_3m,
    (min(months_ago) FILTER (overdue_amt > 0))::INT AS months_since_late
FROM pairs
GROUP BY ALL
