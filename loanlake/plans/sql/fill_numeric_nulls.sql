SELECT * EXCLUDE (mob, installments_missed, first_missed_date, dpd) FROM (${all_clean_loans})
