WITH raw_financials AS (${landed_financials})
SELECT DISTINCT ON (customer_id, snapshot_date) *
FROM (${clean_financials})
ORDER BY ALL NULLS FIRST
