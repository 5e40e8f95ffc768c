WITH loans AS (${known_loans}),
checks AS (
    SELECT loan_id, later.snapshot_date,
        unnest(['balance', 'overdue', 'installment']) AS rule,
        later.customer_id,
        unnest([earlier.balance::DOUBLE - later.paid_amt,
                earlier.overdue_amt::DOUBLE + later.due_amt - later.paid_amt,
                earlier.installment_num::DOUBLE + 1]) AS expected,
        unnest([later.balance::DOUBLE, later.overdue_amt::DOUBLE, later.installment_num::DOUBLE]) AS actual
    FROM loans AS later JOIN loans AS earlier USING (loan_id)
    WHERE later.snapshot_date = earlier.snapshot_date + INTERVAL 1 MONTH
)
SELECT * FROM checks WHERE isfinite(expected) AND isfinite(actual) AND abs(actual - expected) > 0.5
