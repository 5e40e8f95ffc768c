-- The new loans of the published months, with the labels that a model trained before July 2024 may know.
WITH released AS (
    SELECT snapshot_date FROM (${gated_publish}) WHERE published
), outcomes AS (
    SELECT loan_id, customer_id, feature_date AS snapshot_date, label_date, label
    FROM (${origination_training_set})
    WHERE label_date IN (FROM released)
)
SELECT loan_id, customer_id, snapshot_date, label, coalesce(label_date < DATE '2024-07-01', false) AS trained_on
FROM (${silver_loans}) JOIN released USING (snapshot_date) LEFT JOIN outcomes USING (loan_id, customer_id, snapshot_date)
WHERE mob = 0 AND loan_id IS NOT NULL AND customer_id IS NOT NULL
