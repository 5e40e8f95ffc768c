-- The same fields gathered per record, in maps by lower-case name and by feature name. The first of a name wins.
WITH cells AS (
    SELECT *, {'text': text, 'int': as_int, 'float': as_float, 'date': as_date} AS readings,
        row_number() OVER (PARTITION BY file_id, line_no, folded_name ORDER BY column_no) = 1 AS is_first_column,
        starts_with(name, 'fe_')
            AND row_number() OVER (PARTITION BY file_id, line_no, name ORDER BY column_no) = 1 AS is_feature
    FROM (${upload_cells})
)
SELECT file_id, feed, line_no,
    map_from_entries(list((folded_name, readings)) FILTER (is_first_column AND name IS NOT NULL)) AS cell,
    map_from_entries(list((name, as_float)) FILTER (is_feature)) AS features
FROM cells
GROUP BY ALL
