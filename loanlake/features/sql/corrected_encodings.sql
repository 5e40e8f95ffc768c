WITH standard AS (
    SELECT loan_id, customer_id, snapshot_date, age, list_value(*COLUMNS('^(loan_type|age_bin)_')) AS standard_flags,
        [trim(piece, ' ') FOR piece IN string_split(replace(type_of_loan, ' and ', ','), ',')] AS pieces
    FROM (${feature_rows})
), corrected AS (
    SELECT loan_id, customer_id, snapshot_date, standard_flags, ${loan_type_flags},
        coalesce(age < 25, false)::INT AS age_bin_lt_25,
        coalesce(age BETWEEN 25 AND 34, false)::INT AS age_bin_25_34,
        coalesce(age BETWEEN 35 AND 49, false)::INT AS age_bin_35_49,
        coalesce(age >= 50, false)::INT AS age_bin_50_plus,
        (age IS NULL)::INT AS age_bin_unknown
    FROM standard
)
SELECT * EXCLUDE standard_flags,
    list_value(*COLUMNS('^(loan_type_|age_bin_[^u])')) IS DISTINCT FROM standard_flags AS differs
FROM corrected
