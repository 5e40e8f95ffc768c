WITH buckets AS (
    SELECT snapshot_date,
        CASE WHEN dpd >= 90 THEN '90_plus' WHEN dpd >= 60 THEN '60_89' WHEN dpd >= 30 THEN '30_59'
             WHEN dpd >= 1 THEN '1_29' WHEN dpd = 0 THEN 'current' ELSE 'unknown' END AS bucket,
        count(*) AS loans, sum(balance::DOUBLE) AS total_balance, sum(overdue_amt::DOUBLE) AS total_overdue
    FROM (${silver_loans})
    GROUP BY ALL
)
SELECT *, total_balance / nullif(sum(total_balance) OVER (PARTITION BY snapshot_date), 0) AS balance_share FROM buckets
