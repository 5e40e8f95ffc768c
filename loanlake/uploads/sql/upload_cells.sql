-- Every field of those records, read as each of the types.
WITH cells AS (
    SELECT file_id, feed, line_no, unnest(header) AS name, unnest(fields) AS text,
        generate_subscripts(header, 1) AS column_no
    FROM (${upload_lines})
    WHERE is_good AND is_current
), named AS (
    SELECT *, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_name,
        regexp_replace(text, '^[\s\x0B]+|[\s\x0B]+$', '', 'g') AS bare
    FROM cells
)
SELECT *,
    try_cast(regexp_extract(text, ${integer_pattern}, 1) AS INT) AS as_int,
    CASE WHEN bare = 'NaN' OR regexp_full_match(bare, ${decimal_pattern}) AND isfinite(try_cast(bare AS FLOAT))
         THEN try_cast(bare AS FLOAT) END AS as_float,
    CASE WHEN regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND bare >= '0001'
         THEN try_cast(bare AS DATE) END AS as_date
FROM named
