SELECT nullif(COLUMNS(* EXCLUDE snapshot_date), ''), snapshot_date
FROM (${landed_attributes})
