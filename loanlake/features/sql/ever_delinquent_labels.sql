WITH loans AS (${known_loans})
SELECT loan_id, observed.customer_id, observed.snapshot_date,
    coalesce(bool_or(history.dpd >= 30), false)::INT AS label, 'ever_30dpd_6mob' AS label_def,
    min(history.snapshot_date) FILTER (history.dpd >= 30) AS first_bad_date,
    max(history.dpd) AS max_dpd, count(*) AS months_observed
FROM loans AS observed JOIN loans AS history USING (loan_id)
WHERE observed.mob = 6 AND history.snapshot_date <= observed.snapshot_date
GROUP BY ALL
