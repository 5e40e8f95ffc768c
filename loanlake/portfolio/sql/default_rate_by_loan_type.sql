WITH used AS (
    SELECT label, [trim(piece, ' ') FOR piece IN string_split(replace(type_of_loan, ' and ', ','), ',')] AS pieces
    FROM (${training_rows})
    WHERE type_of_loan IS NOT NULL
)
SELECT loan_type, count(*) AS loans, count(*) FILTER (label = 1) AS defaults, avg(label) AS default_rate,
    avg(label) / (SELECT nullif(avg(label), 0) FROM used) AS lift
FROM (SELECT label, unnest(list_distinct(pieces)) AS loan_type FROM used)
WHERE loan_type != ''
GROUP BY loan_type
