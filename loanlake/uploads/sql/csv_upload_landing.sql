WITH counted AS (
    SELECT file_id, max(len(header)) AS header_fields, count(*) FILTER (is_good) AS good_records,
        count(*) FILTER (NOT is_good AND NOT is_header) AS bad_records
    FROM (${upload_lines})
    GROUP BY ALL
)
SELECT file_id, feed, file_name,
    row_number() OVER (PARTITION BY feed, file_name ORDER BY received_at DESC, file_id DESC) = 1 AS is_current,
    coalesce(header_fields, 0)::INT AS header_fields,
    coalesce(good_records, 0) AS good_records,
    coalesce(bad_records, 0) AS bad_records
FROM branch_uploads LEFT JOIN counted USING (file_id)
