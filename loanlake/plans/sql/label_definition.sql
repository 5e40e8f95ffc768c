SELECT label_def, snapshot_date, count(*) AS labels, sum(label)::BIGINT AS defaults
FROM (${gold_label_store})
GROUP BY ALL
