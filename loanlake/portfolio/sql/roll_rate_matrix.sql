WITH states AS (
    SELECT loan_id, snapshot_date, balance, least(greatest(installments_missed, 0), 4) AS state FROM (${known_loans})
), moves AS (
    SELECT start.snapshot_date, start.state AS from_state, coalesce(next.state, -1) AS to_state, count(*) AS loans,
        sum(start.balance::DOUBLE) AS total_balance
    FROM states AS start
    LEFT JOIN states AS next
        ON next.loan_id = start.loan_id AND next.snapshot_date = start.snapshot_date + INTERVAL 1 MONTH
    WHERE start.snapshot_date < DATE '2024-12-01'
    GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER (PARTITION BY snapshot_date, from_state) AS roll_rate FROM moves
