SELECT loan_id, customer_id, coalesce(dpd >= threshold, false)::INT AS label,
    format('{}dpd_{}mob', threshold, mob) AS label_def, snapshot_date
FROM (${silver_loans})
JOIN (VALUES (30, 6), (60, 6), (90, 12)) AS definitions(threshold, mob) USING (mob)
