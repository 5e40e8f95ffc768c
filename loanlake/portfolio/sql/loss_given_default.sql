WITH defaults AS (
    SELECT DISTINCT ON (loan_id) loan_id, customer_id, snapshot_date AS default_date, balance::DOUBLE AS exposure
    FROM (${known_loans})
    WHERE installments_missed >= 4
    ORDER BY snapshot_date
), booked AS (
    SELECT defaults.*,
        round(coalesce(sum(amount) FILTER (entry_type = 'write_off'), 0), 2) AS written_off,
        round(coalesce(sum(amount) FILTER (entry_type = 'recovery'), 0), 2) AS recovered
    FROM defaults
    LEFT JOIN (SELECT DISTINCT * FROM loan_losses WHERE isfinite(amount)) AS entry
        ON entry.loan_id = defaults.loan_id AND entry_date BETWEEN default_date AND DATE '2024-12-01'
    GROUP BY ALL
)
SELECT *,
    CASE WHEN isfinite(exposure) AND exposure > 0 THEN least(greatest((written_off - recovered) / exposure, 0), 1) END
        AS lgd,
    default_date <= DATE '2023-12-01' AS is_mature
FROM booked
