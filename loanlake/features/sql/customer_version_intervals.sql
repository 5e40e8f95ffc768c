WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY customer_id, age, occupation ORDER BY snapshot_date) AS island
    FROM (${silver_attributes})
    WHERE customer_id IS NOT NULL
), versions AS (
    SELECT customer_id, age, occupation, island, min(snapshot_date) AS valid_from, count(*) AS snapshots
    FROM islands
    GROUP BY ALL
)
SELECT customer_id, (row_number() OVER history)::INT AS version_no, valid_from,
    lead(valid_from) OVER history AS valid_to, age, occupation, snapshots
FROM versions
WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from)
