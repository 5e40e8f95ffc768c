-- Every row of raw_attributes with the number that its age spells, before the range check.
SELECT *, try_cast(regexp_extract(age, ${integer_pattern}, 1) AS INT) AS age_read
FROM raw_attributes
