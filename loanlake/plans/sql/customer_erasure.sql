-- The counts of a backfill from the whole sources, and of one from the sources without the expired borrowers.
WITH expired AS (
    SELECT ${person} AS person FROM (${landed_loans}) GROUP BY ALL HAVING max(snapshot_date) < DATE '2023-12-01'
), kept_loans AS (FROM loan_daily ANTI JOIN expired ON person = ${person}),
kept_clickstream AS (FROM customer_clickstream ANTI JOIN expired ON person = ${person}),
kept_attributes AS (FROM customer_attributes ANTI JOIN expired ON person = ${person}),
kept_financials AS (FROM customer_financials ANTI JOIN expired ON person = ${person}),
erased AS (
    WITH loan_daily AS (FROM kept_loans), customer_clickstream AS (FROM kept_clickstream),
        customer_attributes AS (FROM kept_attributes), customer_financials AS (FROM kept_financials)
    SELECT * FROM (${full_backfill})
)
SELECT table_name, snapshot_date, whole.row_count AS rows_before, erased.row_count AS rows_after,
    erased.row_count AS rows_after_rerun
FROM (${full_backfill}) AS whole JOIN erased USING (table_name, snapshot_date)
WHERE table_name != 'training_set'
