WITH RECURSIVE chances AS MATERIALIZED (${migration_chances}),
outlook(horizon_months, state, chance_of_default) AS (
    SELECT 0, 4, 1::DOUBLE
    UNION ALL
    SELECT horizon_months + 1, from_state, sum(chance * chance_of_default)
    FROM outlook JOIN chances ON to_state = state
    WHERE horizon_months < 360
    GROUP BY ALL
), running AS (
    SELECT *, CASE state WHEN 0 THEN 1 WHEN 4 THEN 3 ELSE 2 END AS stage,
        least(greatest(tenure::BIGINT - mob, 0), CASE state WHEN 0 THEN 12 ELSE 360 END)::INT AS horizon_months
    FROM (${running_loans})
), factors AS (
    SELECT loan_id, customer_id, stage, horizon_months, coalesce(chance_of_default, 0) AS default_probability,
        CASE WHEN balance > 0 AND isfinite(balance) THEN balance::DOUBLE ELSE 0 END AS exposure,
        (SELECT coalesce(avg(lgd), 1) FROM (${loss_given_default}) WHERE is_mature) AS lgd
    FROM running LEFT JOIN outlook USING (state, horizon_months)
)
SELECT *, default_probability * exposure * lgd AS provision FROM factors
