WITH ledger AS (
    SELECT loan_id, snapshot_date, dpd,
        sum(CASE WHEN isfinite(due_amt) THEN due_amt::DOUBLE ELSE 0 END) OVER so_far AS due,
        sum(CASE WHEN isfinite(paid_amt) THEN paid_amt::DOUBLE ELSE 0 END) OVER so_far AS paid
    FROM (${known_loans})
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY snapshot_date)
), aged AS (
    SELECT loan_id, present.snapshot_date, present.dpd,
        CASE WHEN present.due - present.paid > 0.5 THEN present.due - present.paid ELSE 0 END AS unpaid_amt,
        min(past.snapshot_date) FILTER (present.due - present.paid > 0.5 AND past.due - present.paid > 0.5)
            AS oldest_unpaid_date
    FROM ledger AS present JOIN ledger AS past USING (loan_id)
    WHERE past.snapshot_date <= present.snapshot_date
    GROUP BY ALL
)
SELECT *, (snapshot_date - oldest_unpaid_date)::INT AS days_unpaid FROM aged
