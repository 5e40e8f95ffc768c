WITH raw_clickstream AS (${landed_clickstream})
SELECT DISTINCT ON (customer_id, snapshot_date) *
FROM (${clean_clickstream})
ORDER BY ALL NULLS FIRST
