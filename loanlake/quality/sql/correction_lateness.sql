WITH corrections AS (
    SELECT 'loan_corrections' AS source, correction_id, received_at, snapshot_date FROM loan_corrections
    UNION SELECT 'financials_corrections', correction_id, received_at, snapshot_date FROM financials_corrections
), lags AS (
    SELECT source, date_trunc('month', snapshot_date)::DATE AS snapshot_month,
        (make_timestamp(epoch_us(received_at))::DATE - snapshot_date)::INT AS lag
    FROM corrections
    WHERE snapshot_date IS NOT NULL
)
SELECT source, snapshot_month, count(*) AS corrections, count(*) FILTER (lag > 30) AS over_30_days,
    list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS median_lag,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
    max(lag) AS max_lag
FROM lags
GROUP BY source, snapshot_month
