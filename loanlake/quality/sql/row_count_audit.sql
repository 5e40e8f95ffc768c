SELECT name.source, month.snapshot_date,
    count(*) FILTER (day(given.snapshot_date) = 1) AS landed_rows,
    count(*) FILTER (day(given.snapshot_date) > 1) AS skipped_rows,
    count(DISTINCT coalesce(key_id, '')) FILTER (day(given.snapshot_date) = 1) AS silver_rows,
    landed_rows - silver_rows AS dropped_rows
FROM (${source_names}) AS name
CROSS JOIN (${calendar}) AS month
LEFT JOIN (${source_keys}) AS given
    ON given.source = name.source AND date_trunc('month', given.snapshot_date) = month.snapshot_date
GROUP BY name.source, month.snapshot_date
