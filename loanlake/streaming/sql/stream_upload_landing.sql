SELECT feed, file_name, file_id, count(*) OVER (PARTITION BY feed, file_name) AS deliveries, good_records, bad_records
FROM (${csv_upload_landing})
QUALIFY is_current
