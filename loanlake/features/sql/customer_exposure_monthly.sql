WITH totals AS (
    SELECT customer_id, snapshot_date, count(*) AS loans, sum(balance::DOUBLE) AS total_balance,
        sum(due_amt::DOUBLE) AS total_due, sum(overdue_amt::DOUBLE) AS total_overdue, max(dpd) AS worst_dpd
    FROM (${silver_loans})
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT totals.*, monthly_inhand_salary,
    CASE WHEN monthly_inhand_salary > 0 AND NOT isnan(monthly_inhand_salary)
         THEN total_due / monthly_inhand_salary END AS debt_service_ratio
FROM totals
ASOF LEFT JOIN (${silver_financials}) AS version
    ON version.customer_id = totals.customer_id AND version.snapshot_date <= totals.snapshot_date
