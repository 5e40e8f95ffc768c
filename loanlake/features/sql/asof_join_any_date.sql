WITH loan AS (
    SELECT DISTINCT loan_id, customer_id, snapshot_date FROM (${all_clean_loans}) WHERE snapshot_date IS NOT NULL
), attribute AS (
    SELECT DISTINCT ON (customer_id, snapshot_date) * FROM (${all_clean_attributes}) ORDER BY ALL NULLS FIRST
), financial AS (
    SELECT DISTINCT ON (customer_id, snapshot_date) * FROM (${all_clean_financials}) ORDER BY ALL NULLS FIRST
)
SELECT loan.*, attribute.snapshot_date AS attributes_date, age, occupation,
    financial.snapshot_date AS financials_date, ${financial_columns}
FROM loan
ASOF LEFT JOIN attribute ON attribute.customer_id = loan.customer_id AND attribute.snapshot_date <= loan.snapshot_date
ASOF LEFT JOIN financial ON financial.customer_id = loan.customer_id AND financial.snapshot_date <= loan.snapshot_date
