WITH finite AS (
    SELECT snapshot_date, feature, CASE WHEN isfinite(value) THEN value END AS value FROM (${feature_values})
)
SELECT snapshot_date, feature, count(value) AS present, count(*) FILTER (value IS NULL) AS missing,
    count(*) FILTER (value = 0) AS zeros, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
    stddev_pop(value) AS stddev
FROM finite
GROUP BY ALL
