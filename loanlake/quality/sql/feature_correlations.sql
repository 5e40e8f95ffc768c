WITH cells AS (
    SELECT row_no, feature, CASE WHEN isfinite(value) THEN value END AS value
    FROM (
        SELECT row_number() OVER () AS row_no,
            COLUMNS('^(dpd|age|annual_income|monthly_inhand_salary|interest_rate)$')::DOUBLE,
            COLUMNS('^([a-z]+_ratio|cum_paid|late_per_miss|fe_.*)$')::DOUBLE
        FROM (${feature_rows})
    )
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE row_no)))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pair_rows,
    CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
          AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value) THEN corr(a.value, b.value) END AS correlation
FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.feature < b.feature
GROUP BY a.feature, b.feature
