SELECT customer_id, snapshot_date, occupation,
    trim(regexp_replace(occupation, '[^A-Za-z\s\x0B]', ' ', 'g'), ' ') AS scrubbed
FROM customer_attributes
