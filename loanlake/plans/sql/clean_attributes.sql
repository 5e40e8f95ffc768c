-- Every row of raw_attributes, cleaned.
SELECT nullif(customer_id, '') AS customer_id,
    CASE WHEN age_read BETWEEN 0 AND 120 THEN age_read END AS age,
    CASE WHEN occupation != ''
         THEN coalesce(nullif(trim(regexp_replace(occupation, '[^A-Za-z\s\x0B]', ' ', 'g'), ' '), ''), 'Unknown')
    END AS occupation,
    snapshot_date
FROM (${read_attributes})
