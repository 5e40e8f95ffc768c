WITH cells AS (
    SELECT feature, label::INT AS label, CASE WHEN NOT isnan(value) THEN value END AS value
    FROM (SELECT ${numeric_feature_columns} FROM (SELECT * EXCLUDE label_def FROM (${training_rows})))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE label)))
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM cells
), scored AS (
    SELECT feature, count(value) AS used_rows, count(value) FILTER (label = 1) AS defaults,
        (sum(mid_rank) FILTER (label = 1 AND value IS NOT NULL) - defaults * (defaults + 1) / 2)
            / nullif(defaults * (used_rows - defaults), 0) AS auc
    FROM ranked
    GROUP BY feature
)
SELECT *, coalesce(auc >= 0.95 OR auc <= 0.05, false) AS suspicious FROM scored
