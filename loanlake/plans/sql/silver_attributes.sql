WITH raw_attributes AS (${landed_attributes})
SELECT DISTINCT ON (customer_id, snapshot_date) *
FROM (${clean_attributes})
ORDER BY ALL NULLS FIRST
