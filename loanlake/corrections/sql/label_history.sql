-- Every key's state after every run is listed in full, and unbroken stretches of one state are then merged.
WITH definitions(label_def, threshold) AS (VALUES ('30dpd_6mob', 30), ('60dpd_6mob', 60)),
usable AS (
    SELECT *, date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS run
    FROM loan_corrections
    WHERE loan_id != '' AND snapshot_date IN (${calendar})
), restated AS (
    WITH raw_loans AS (SELECT DISTINCT * FROM usable)
    SELECT * FROM (${clean_loans})
), candidates AS (
    SELECT loan_id, snapshot_date, customer_id, mob, dpd, false AS is_void, DATE '0001-01-01' AS run,
        NULL AS received_at, NULL AS correction_id
    FROM (${known_loans})
    WHERE mob = 6
    UNION ALL
    SELECT loan_id, snapshot_date, customer_id, mob, dpd, is_void, run, received_at, correction_id FROM restated
), runs AS (
    SELECT run, row_number() OVER (ORDER BY run) AS run_no FROM (SELECT run FROM usable UNION SELECT DATE '0001-01-01')
), states AS (
    SELECT DISTINCT ON (loan_id, snapshot_date, run_no) loan_id, snapshot_date, run_no, customer_id, mob, dpd, is_void
    FROM candidates JOIN runs ON candidates.run <= runs.run
    ORDER BY received_at DESC NULLS LAST, correction_id DESC
), labels AS (
    SELECT label_def, loan_id, snapshot_date, run_no, customer_id, coalesce(dpd >= threshold, false)::INT AS label
    FROM states, definitions
    WHERE mob = 6 AND NOT is_void
), stretches AS (
    SELECT * EXCLUDE (run_no, stretch), min(run_no) AS first_run, max(run_no) AS last_run
    FROM (
        SELECT *,
            run_no - row_number() OVER (PARTITION BY label_def, loan_id, snapshot_date, customer_id, label ORDER BY run_no)
                AS stretch
        FROM labels
    )
    GROUP BY label_def, loan_id, snapshot_date, customer_id, label, stretch
)
SELECT label_def, loan_id, snapshot_date,
    (row_number() OVER (PARTITION BY label_def, loan_id, snapshot_date ORDER BY first_run))::INT AS version_no,
    customer_id, label, nullif(began.run, DATE '0001-01-01') AS valid_from, ended.run AS valid_to
FROM stretches
JOIN runs AS began ON began.run_no = first_run
LEFT JOIN runs AS ended ON ended.run_no = last_run + 1
