SELECT customer_id, snapshot_date, age,
    CASE WHEN age < 25 THEN 'lt_25' WHEN age < 35 THEN '25_34' WHEN age < 50 THEN '35_49' ELSE '50_plus' END AS age_band
FROM (${silver_attributes})
