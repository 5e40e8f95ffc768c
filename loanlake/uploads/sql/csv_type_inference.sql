WITH headers AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM (${upload_lines})
    WHERE is_header AND is_current
), filled AS (
    SELECT *, regexp_full_match(text, '[+-]?[0-9]+') AS is_whole FROM (${upload_cells}) WHERE text IS NOT NULL
)
SELECT file_id, column_no, column_name,
    CASE WHEN count(text) = 0 THEN 'string'
         WHEN bool_and(is_whole AND as_int IS NOT NULL) THEN 'int'
         WHEN bool_and(is_whole AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
         WHEN bool_and(text = 'NaN' OR text = bare AND regexp_full_match(text, ${decimal_pattern})) THEN 'double'
         WHEN bool_and(text = bare AND as_date IS NOT NULL) THEN 'date'
         ELSE 'string' END AS inferred_type,
    count(text) AS filled
FROM headers LEFT JOIN filled USING (file_id, column_no)
GROUP BY file_id, column_no, column_name
