-- One flag per age band; a missing age counts as the oldest.
coalesce(age < 25, false)::INT AS age_bin_lt_25,
coalesce(age BETWEEN 25 AND 34, false)::INT AS age_bin_25_34,
coalesce(age BETWEEN 35 AND 49, false)::INT AS age_bin_35_49,
coalesce(age >= 50, true)::INT AS age_bin_50_plus
