-- Every row of raw_clickstream with its features as floats.
SELECT nullif(customer_id, '') AS customer_id, snapshot_date,
    CASE WHEN typeof(COLUMNS('^fe_.*')) != 'VARCHAR' THEN try_cast(COLUMNS('^fe_.*') AS FLOAT)
         WHEN regexp_full_match(COLUMNS('^fe_.*')::VARCHAR, ${decimal_pattern})
              AND isfinite(try_cast(COLUMNS('^fe_.*') AS FLOAT)) THEN try_cast(COLUMNS('^fe_.*') AS FLOAT)
    END AS "\0"
FROM raw_clickstream
