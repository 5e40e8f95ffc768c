WITH checks AS (
    SELECT snapshot_date, loan_rows, nullif(concat_ws(',',
        CASE WHEN loan_rows = 0 OR loan_rows < avg(loan_rows) OVER before / 2 THEN 'loan_rows' END,
        CASE WHEN with_attributes = 0 OR with_attributes < avg(with_attributes) OVER before / 2
            THEN 'with_attributes' END,
        CASE WHEN with_financials = 0 OR with_financials < avg(with_financials) OVER before / 2
            THEN 'with_financials' END,
        CASE WHEN with_clickstream = 0 OR with_clickstream < avg(with_clickstream) OVER before / 2
            THEN 'with_clickstream' END
    ), '') AS failed_checks
    FROM (${feature_join_coverage})
    WINDOW before AS (ORDER BY snapshot_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
), labels AS (
    SELECT snapshot_date, count(*) AS labels FROM (${gold_label_store}) GROUP BY ALL
)
SELECT snapshot_date, failed_checks IS NULL AS published, failed_checks,
    if(failed_checks IS NULL, loan_rows, 0) AS feature_rows,
    if(failed_checks IS NULL, coalesce(labels, 0), 0) AS label_rows,
    if(failed_checks IS NULL, 0, loan_rows) AS held_feature_rows,
    if(failed_checks IS NULL, 0, coalesce(labels, 0)) AS held_label_rows
FROM checks LEFT JOIN labels USING (snapshot_date)
