-- The loans of the latest month, with their state.
SELECT *, least(greatest(installments_missed, 0), 4) AS state
FROM (${known_loans})
WHERE snapshot_date = DATE '2024-12-01'
