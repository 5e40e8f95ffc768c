SELECT file_id, line_no, unnest(map_keys(features)) AS feature, cell['customer_id'].text AS customer_id,
    cell['snapshot_date'].date AS snapshot_date, unnest(map_values(features)) AS feature_value
FROM (${upload_records})
WHERE feed = 'clickstream'
