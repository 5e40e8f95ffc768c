WITH borrowers AS (
    SELECT snapshot_date, customer_id, count(*) AS loans, sum(balance::DOUBLE) AS total_balance
    FROM (${silver_loans})
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, nullif(sum(total_balance) OVER (PARTITION BY snapshot_date), 0) AS book FROM borrowers
)
SELECT snapshot_date, (row_number() OVER by_size)::INT AS rank_no, customer_id, loans, total_balance,
    total_balance / book AS share, sum(total_balance / book) OVER by_size AS cumulative_share
FROM shares
WINDOW by_size AS (PARTITION BY snapshot_date ORDER BY total_balance DESC, customer_id)
QUALIFY rank_no <= 20
