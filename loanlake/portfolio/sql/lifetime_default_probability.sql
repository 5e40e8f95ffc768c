WITH RECURSIVE chances AS MATERIALIZED (${migration_chances}),
outlook(months_left, state, chance_of_default) AS (
    SELECT 0, 4, 1::DOUBLE
    UNION ALL
    SELECT months_left + 1, from_state, sum(chance * chance_of_default)
    FROM outlook JOIN chances ON to_state = state
    WHERE months_left < 360
    GROUP BY ALL
), running AS (
    SELECT *, least(greatest(tenure::BIGINT - mob, 0), 360)::INT AS months_left FROM (${running_loans})
)
SELECT loan_id, customer_id, state, months_left, coalesce(chance_of_default, 0) AS default_probability,
    default_probability * CASE WHEN balance > 0 AND isfinite(balance) THEN balance ELSE 0 END
        AS expected_default_balance
FROM running LEFT JOIN outlook USING (state, months_left)
