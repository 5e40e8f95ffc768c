-- The keys of source_rows that have several rows.
WITH variants AS (
    SELECT *, count(*) AS copies FROM source_rows WHERE key_id != '' AND snapshot_date IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT key_id, snapshot_date, sum(copies)::BIGINT AS row_count, count(*) AS variants,
        CASE WHEN count(DISTINCT row(COLUMNS(* EXCLUDE (key_id, snapshot_date, copies)))) > 1
             THEN any_value(alias(COLUMNS(* EXCLUDE (key_id, snapshot_date, copies)))) END
    FROM variants
    GROUP BY key_id, snapshot_date
)
SELECT key_id, snapshot_date, row_count, variants,
    concat_ws(',', *COLUMNS(* EXCLUDE (key_id, snapshot_date, row_count, variants))) AS differing_columns
FROM compared
WHERE row_count > 1
