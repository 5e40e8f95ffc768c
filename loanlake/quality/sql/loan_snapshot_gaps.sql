WITH loans AS (${known_loans}),
neighbours AS MATERIALIZED (
    SELECT earlier.loan_id, (earlier.snapshot_date + INTERVAL 1 MONTH)::DATE AS gap_start,
        (later.snapshot_date - INTERVAL 1 MONTH)::DATE AS gap_end,
        (date_diff('month', earlier.snapshot_date, later.snapshot_date) - 1)::INT AS months_missing,
        earlier.customer_id, earlier.mob AS mob_before, later.mob AS mob_after,
        earlier.mob < 6 AND later.mob > 6 AS hides_label
    FROM loans AS later
    ASOF JOIN loans AS earlier ON earlier.loan_id = later.loan_id AND earlier.snapshot_date < later.snapshot_date
)
SELECT * FROM neighbours WHERE months_missing > 0
