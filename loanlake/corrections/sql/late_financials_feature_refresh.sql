WITH winners AS (
    SELECT DISTINCT ON (customer_id, snapshot_date) * EXCLUDE received_at
    FROM financials_corrections
    WHERE customer_id != '' AND snapshot_date IN (${calendar})
    ORDER BY received_at DESC, correction_id DESC
), history AS (
    SELECT * FROM (${silver_financials}) ANTI JOIN winners USING (customer_id, snapshot_date)
    UNION ALL BY NAME
    (WITH raw_financials AS (FROM winners) SELECT * FROM (${clean_financials}))
), versions AS (
    SELECT *, string_split(replace(type_of_loan, ' and ', ','), ',') AS pieces FROM history
), looked_up AS MATERIALIZED (
    SELECT loan_id, loan.customer_id, loan.snapshot_date, versions.snapshot_date AS financials_date, correction_id,
        ${financial_columns}, ${loan_type_flags}
    FROM (${silver_loans}) AS loan
    ASOF LEFT JOIN versions ON versions.customer_id = loan.customer_id AND versions.snapshot_date <= loan.snapshot_date
)
SELECT * FROM looked_up WHERE correction_id IS NOT NULL
