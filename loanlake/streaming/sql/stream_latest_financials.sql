WITH versions AS (
    SELECT DISTINCT ON (customer_id, snapshot_date) *
    FROM (${all_clean_financials})
    WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
    ORDER BY ALL NULLS FIRST
)
SELECT DISTINCT ON (customer_id) customer_id, snapshot_date AS financials_date, ${financial_columns}
FROM versions
ORDER BY snapshot_date DESC
