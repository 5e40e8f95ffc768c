SELECT * FROM (${full_backfill}) WHERE starts_with(table_name, 'bronze_')
