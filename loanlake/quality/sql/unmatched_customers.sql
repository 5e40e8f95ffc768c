WITH attributes AS (
    SELECT customer_id FROM (${silver_attributes}) WHERE customer_id IS NOT NULL
), financials AS (
    SELECT customer_id FROM (${silver_financials}) WHERE customer_id IS NOT NULL
), borrowers AS (
    SELECT customer_id, customer_id IN (FROM attributes) AS has_attributes,
        customer_id IN (FROM financials) AS has_financials, count(*) AS loan_rows, count(DISTINCT loan_id) AS loans
    FROM (${silver_loans})
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT borrowers.*, min(known.customer_id) AS likely_id
FROM borrowers
LEFT JOIN (FROM attributes INTERSECT FROM financials) AS known
    ON translate(trim(known.customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        = translate(trim(borrowers.customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE NOT (has_attributes AND has_financials)
GROUP BY ALL
