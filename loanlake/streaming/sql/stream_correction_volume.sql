SELECT make_timestamp(epoch_us(received_at))::DATE - days_in::INT AS period_start, count(*) AS corrections,
    count(*) FILTER (is_void) AS voids, min(snapshot_date) AS oldest_snapshot
FROM (SELECT DISTINCT ON (correction_id) *, range(7) AS offsets FROM loan_corrections), unnest(offsets) AS days(days_in)
GROUP BY ALL
