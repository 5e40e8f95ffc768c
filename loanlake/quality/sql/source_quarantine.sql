WITH judged AS (
    SELECT source, CASE
        WHEN snapshot_date IS NULL THEN 'no_date'
        WHEN snapshot_date NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' THEN 'outside_range'
        WHEN day(snapshot_date) != 1 THEN 'not_month_start'
        WHEN trim(key_id, ' ') != '' AND trim(customer_id, ' ') != '' THEN 'accepted'
        ELSE 'no_id' END AS verdict
    FROM (${source_keys})
), verdicts AS (
    SELECT source, unnest(['no_date', 'outside_range', 'not_month_start', 'no_id', 'accepted']) AS verdict
    FROM (${source_names})
), counted AS (
    SELECT source, verdict, count(judged.source) AS row_count
    FROM verdicts LEFT JOIN judged USING (source, verdict)
    GROUP BY ALL
)
SELECT *, row_count / nullif(sum(row_count) OVER (PARTITION BY source), 0) AS share FROM counted
