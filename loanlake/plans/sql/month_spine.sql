WITH spine AS (
    SELECT unnest(generate_series(date_trunc('month', min(snapshot_date)), max(snapshot_date), INTERVAL 1 MONTH))::DATE
        AS snapshot_date
    FROM loan_daily
)
SELECT snapshot_date, count(loan_daily.snapshot_date) AS loan_rows
FROM spine LEFT JOIN loan_daily USING (snapshot_date)
GROUP BY ALL
