-- The monthly chance of each move between states. States without a free move stay put.
WITH observed AS (
    SELECT from_state, to_state, sum(loans) / sum(sum(loans)) OVER (PARTITION BY from_state) AS chance
    FROM (${roll_rate_matrix})
    WHERE from_state < 4
    GROUP BY from_state, to_state
)
SELECT * FROM observed
UNION ALL
SELECT state::INT, state::INT, 1 FROM range(-1, 5) AS states(state) WHERE state NOT IN (SELECT from_state FROM observed)
