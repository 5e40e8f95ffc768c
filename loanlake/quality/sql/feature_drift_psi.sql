WITH watched AS (
    SELECT snapshot_date, feature, CASE WHEN NOT isnan(value) THEN value END AS value,
        year(snapshot_date) = 2023 AS is_baseline
    FROM (${feature_values})
    WHERE starts_with(feature, 'fe_')
        OR feature IN ('loan_amt', 'dpd', 'age', 'annual_income', 'interest_rate', 'monthly_balance')
), sorted AS (
    SELECT feature, list(value ORDER BY value) AS baseline
    FROM watched
    WHERE is_baseline AND value IS NOT NULL
    GROUP BY ALL
), deciles AS (
    SELECT feature, list_distinct([baseline[(k * len(baseline) + 9) // 10] FOR k IN range(1, 10)]) AS cuts FROM sorted
), binned AS (
    SELECT feature, snapshot_date, is_baseline,
        CASE WHEN value IS NULL THEN -1 ELSE coalesce(len([cut FOR cut IN cuts IF cut < value]), 0) END AS bin,
        count(*) AS n
    FROM watched LEFT JOIN deciles USING (feature)
    GROUP BY ALL
), months AS (
    SELECT feature, snapshot_date, sum(n)::BIGINT AS row_count FROM binned WHERE NOT is_baseline GROUP BY ALL
), shares AS (
    SELECT feature, months.snapshot_date, row_count, bin,
        greatest(coalesce(sum(n) FILTER (binned.snapshot_date = months.snapshot_date), 0) / row_count, 0.0001) AS a,
        coalesce(sum(n) FILTER (is_baseline), 0) AS baseline_rows,
        sum(baseline_rows) OVER (PARTITION BY feature, months.snapshot_date) AS all_baseline_rows,
        CASE WHEN all_baseline_rows > 0 THEN greatest(baseline_rows / all_baseline_rows, 0.0001) END AS e
    FROM months JOIN binned USING (feature)
    GROUP BY feature, months.snapshot_date, row_count, bin
)
SELECT feature, snapshot_date, row_count, sum((a - e) * ln(a / e)) AS psi FROM shares GROUP BY ALL
