-- Every clickstream feature, with 0 for null and NaN.
CASE WHEN NOT isnan(COLUMNS('^fe_.*')) THEN COLUMNS('^fe_.*') ELSE 0 END AS "\0"
