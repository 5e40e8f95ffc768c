WITH scrubbed AS (
    SELECT nullif(customer_id, '') AS customer_id, snapshot_date, nullif(payment_behaviour, '') AS payment_behaviour,
        trim(regexp_replace(nullif(payment_behaviour, ''), '[^A-Za-z\s\x0B]', ' ', 'g'), ' ') AS letters
    FROM customer_financials
)
SELECT * EXCLUDE letters, CASE WHEN letters = '' THEN 'Unknown' ELSE letters END AS cleaned FROM scrubbed
