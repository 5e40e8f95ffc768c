-- Every row of raw_loans, typed, zero-filled and with its delinquency.
WITH counted AS (
    SELECT *, coalesce(try_cast(ceil(overdue_amt::DOUBLE / nullif(due_amt::DOUBLE, 0)) AS INT), 0) AS missed
    FROM (${typed_loans})
), filled AS (
    SELECT * REPLACE (
        coalesce(tenure, 0) AS tenure,
        coalesce(installment_num, 0) AS installment_num,
        CASE WHEN NOT isnan(loan_amt) THEN loan_amt ELSE 0 END AS loan_amt,
        CASE WHEN NOT isnan(due_amt) THEN due_amt ELSE 0 END AS due_amt,
        CASE WHEN NOT isnan(paid_amt) THEN paid_amt ELSE 0 END AS paid_amt,
        CASE WHEN NOT isnan(overdue_amt) THEN overdue_amt ELSE 0 END AS overdue_amt,
        CASE WHEN NOT isnan(balance) THEN balance ELSE 0 END AS balance
    )
    FROM counted
), dated AS (
    SELECT * EXCLUDE missed, installment_num AS mob, missed AS installments_missed,
        CASE WHEN missed > 0 AND missed <= date_diff('month', DATE '0001-01-01', snapshot_date)
             THEN (snapshot_date - to_months(missed))::DATE END AS first_missed_date
    FROM filled
)
SELECT *, CASE WHEN overdue_amt > 0 THEN snapshot_date - first_missed_date ELSE 0 END::INT AS dpd
FROM dated
