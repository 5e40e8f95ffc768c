WITH old AS (
    SELECT * FROM (${gold_label_store}) WHERE loan_id IS NOT NULL
), new AS (
    SELECT loan_id, snapshot_date, customer_id, coalesce(dpd >= 30, false)::INT AS label
    FROM (${loan_corrections_merge})
    WHERE mob = 6 AND loan_id IS NOT NULL
)
SELECT loan_id, snapshot_date,
    CASE WHEN new.label IS NULL THEN old.customer_id ELSE new.customer_id END AS customer_id,
    CASE WHEN old.label IS NULL THEN 'added' WHEN new.label IS NULL THEN 'removed' ELSE 'flipped' END AS change,
    old.label AS old_label, new.label AS new_label
FROM old FULL JOIN new USING (loan_id, snapshot_date)
WHERE old.label IS DISTINCT FROM new.label
