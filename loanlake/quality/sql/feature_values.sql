-- One row per feature store row and numeric column.
SELECT snapshot_date, feature, value
FROM (SELECT snapshot_date, ${numeric_feature_columns} FROM (${feature_rows}))
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE snapshot_date)))
