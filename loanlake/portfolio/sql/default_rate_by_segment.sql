WITH segments AS (
    SELECT strftime(snapshot_date, '%Y-%m') AS month, coalesce(occupation, '(none)') AS job, label, balance,
        CASE WHEN age_bin_lt_25 = 1 THEN 'lt_25' WHEN age_bin_25_34 = 1 THEN '25_34'
             WHEN age_bin_35_49 = 1 THEN '35_49' ELSE '50_plus' END AS band
    FROM (${training_rows})
)
SELECT coalesce(month, '(all)') AS label_month, coalesce(band, '(all)') AS age_band,
    coalesce(job, '(all)') AS occupation,
    count(*) AS loans, count(*) FILTER (label = 1) AS defaults, avg(label) AS default_rate,
    coalesce(sum(balance::DOUBLE) FILTER (label = 1), 0) AS defaulted_balance
FROM segments
GROUP BY CUBE (month, band, job)
HAVING count(*) > 0
