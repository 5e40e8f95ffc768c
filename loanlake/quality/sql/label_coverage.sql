WITH loans AS (${known_loans}),
openings AS (
    SELECT opened.snapshot_date AS vintage, (opened.snapshot_date + INTERVAL 6 MONTH)::DATE AS label_date,
        bool_or(later.snapshot_date = label_date AND later.mob = 6) AS has_label,
        bool_or(later.snapshot_date = label_date AND later.customer_id = opened.customer_id) AS same_customer,
        max(later.snapshot_date) AS last_date,
        bool_or(later.snapshot_date < label_date AND later.dpd >= 30) AS was_late
    FROM loans AS opened JOIN loans AS later USING (loan_id)
    WHERE opened.mob = 0 AND later.snapshot_date >= opened.snapshot_date
    GROUP BY loan_id, opened.snapshot_date
)
SELECT vintage,
    CASE WHEN label_date > DATE '2024-12-01' THEN 'not_yet_due'
         WHEN has_label AND same_customer THEN 'labelled'
         WHEN has_label THEN 'customer_differs'
         WHEN last_date < label_date THEN 'ended_early'
         ELSE 'month_missing' END AS fate,
    count(*) AS loans, count(*) FILTER (was_late) AS late_before_label,
    count(*) / sum(count(*)) OVER (PARTITION BY vintage) AS share
FROM openings
GROUP BY vintage, fate
