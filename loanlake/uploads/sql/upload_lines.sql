-- The non-empty lines of every file, with their fields and the file's header. Broken quoting gives no fields.
WITH files AS (
    SELECT file_id, feed, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
        row_number() OVER (PARTITION BY feed, file_name ORDER BY received_at DESC, file_id DESC) = 1 AS is_current
    FROM branch_uploads
), numbered AS (
    SELECT file_id, feed, is_current, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no FROM files
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM numbered
    WHERE line != ''
)
SELECT *, first_value(fields) OVER file AS header, row_number() OVER file = 1 AS is_header,
    NOT is_header AND coalesce(len(fields) = len(header), false) AS is_good
FROM split
WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
