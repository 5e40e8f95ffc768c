WITH stored AS (
    SELECT 'bronze_loans' AS table_name, snapshot_date FROM (${landed_loans})
    UNION ALL SELECT 'bronze_clickstream', snapshot_date FROM (${landed_clickstream})
    UNION ALL SELECT 'bronze_attributes', snapshot_date FROM (${landed_attributes})
    UNION ALL SELECT 'bronze_financials', snapshot_date FROM (${landed_financials})
    UNION ALL SELECT 'silver_loans', snapshot_date FROM (${silver_loans})
    UNION ALL SELECT 'silver_clickstream', snapshot_date FROM (${silver_clickstream})
    UNION ALL SELECT 'silver_attributes', snapshot_date FROM (${silver_attributes})
    UNION ALL SELECT 'silver_financials', snapshot_date FROM (${silver_financials})
    UNION ALL SELECT 'gold_feature_store', snapshot_date FROM (${feature_projection})
    UNION ALL SELECT 'gold_label_store', snapshot_date FROM (${gold_label_store})
    UNION ALL SELECT 'training_set', snapshot_date FROM (${training_rows})
), table_months AS (
    SELECT snapshot_date, unnest([
        'bronze_loans', 'bronze_clickstream', 'bronze_attributes', 'bronze_financials',
        'silver_loans', 'silver_clickstream', 'silver_attributes', 'silver_financials',
        'gold_feature_store', 'gold_label_store', 'training_set'
    ]) AS table_name
    FROM (${calendar})
)
SELECT table_name, snapshot_date, count(stored.table_name) AS row_count
FROM table_months LEFT JOIN stored USING (table_name, snapshot_date)
GROUP BY ALL
