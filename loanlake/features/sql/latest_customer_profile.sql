WITH attributes AS (
    SELECT DISTINCT ON (customer_id) *
    FROM (${silver_attributes})
    WHERE customer_id IS NOT NULL
    ORDER BY snapshot_date DESC
), financials AS (
    SELECT DISTINCT ON (customer_id) *
    FROM (${silver_financials})
    WHERE customer_id IS NOT NULL
    ORDER BY snapshot_date DESC
)
SELECT customer_id, attributes.snapshot_date AS attributes_date, age, occupation,
    financials.snapshot_date AS financials_date, ${financial_columns}
FROM attributes FULL JOIN financials USING (customer_id)
