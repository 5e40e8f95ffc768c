WITH matches AS (
    SELECT attribute.snapshot_date, attributes_date, financials_date, clickstream_date
    FROM (${asof_join_attributes}) AS attribute
    JOIN (${asof_join_financials}) AS financial
        ON financial.loan_id IS NOT DISTINCT FROM attribute.loan_id
        AND financial.snapshot_date = attribute.snapshot_date
    JOIN (${left_join_clickstream}) AS click
        ON click.loan_id IS NOT DISTINCT FROM attribute.loan_id AND click.snapshot_date = attribute.snapshot_date
)
SELECT snapshot_date, count(matches.snapshot_date) AS loan_rows, count(attributes_date) AS with_attributes,
    count(financials_date) AS with_financials, count(clickstream_date) AS with_clickstream,
    count(attributes_date) FILTER (financials_date IS NOT NULL AND clickstream_date IS NOT NULL) AS with_all,
    avg(snapshot_date - attributes_date) AS attributes_age_days,
    avg(snapshot_date - financials_date) AS financials_age_days
FROM (${calendar}) LEFT JOIN matches USING (snapshot_date)
GROUP BY ALL
