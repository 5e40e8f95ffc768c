WITH cells AS (
    SELECT feature, label, CASE WHEN NOT isnan(value) THEN value END AS value
    FROM (
        SELECT label,
            COLUMNS('^(loan_amt|tenure|age|annual_income|num_of_loan|interest_rate)$')::DOUBLE,
            COLUMNS('^(delay_from_due_date|monthly_balance|fe_.*)$')::DOUBLE
        FROM (${origination_training_set})
    )
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE label)))
), binned AS (
    SELECT *, CASE WHEN value IS NULL THEN -1
                   ELSE 10 * (rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1)
                       // count(value) OVER (PARTITION BY feature) END::INT AS bin
    FROM cells
), bins AS (
    SELECT feature, bin, min(value) AS min_value, max(value) AS max_value,
        count(*) FILTER (label = 0) AS goods, count(*) FILTER (label = 1) AS bads
    FROM binned
    GROUP BY ALL
), shares AS (
    SELECT *, (goods + 0.5) / nullif(sum(goods) OVER (PARTITION BY feature), 0) AS g,
        (bads + 0.5) / nullif(sum(bads) OVER (PARTITION BY feature), 0) AS b
    FROM bins
)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe, sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS iv FROM shares
