SELECT dpd_threshold, grid.mob::INT AS mob, format('{}dpd_{}mob', dpd_threshold, grid.mob) AS label_def,
    count(loans.mob) AS labelled, count(*) FILTER (dpd >= dpd_threshold) AS defaults,
    defaults / nullif(labelled, 0) AS default_rate
FROM (SELECT mob, unnest([1, 30, 60, 90]) AS dpd_threshold FROM range(1, 13) AS mobs(mob)) AS grid
LEFT JOIN (${silver_loans}) AS loans ON loans.mob = grid.mob
GROUP BY dpd_threshold, grid.mob
