SELECT * REPLACE (nullif(customer_id, '') AS customer_id, nullif(fe_20, '') AS fe_20, nullif(feed_tag, '') AS feed_tag)
FROM (${landed_clickstream})
