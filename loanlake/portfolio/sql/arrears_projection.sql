WITH RECURSIVE chances AS MATERIALIZED (${migration_chances}),
book(months_ahead, state, loans) AS (
    SELECT 0, state, count(*)::DOUBLE FROM (${running_loans}) GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, to_state, sum(loans * chance)
    FROM book JOIN chances ON from_state = state
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT months_ahead::INT AS months_ahead, state::INT AS state, coalesce(loans, 0) AS expected_loans
FROM range(13) AS months(months_ahead) CROSS JOIN range(-1, 5) AS states(state)
LEFT JOIN book USING (months_ahead, state)
