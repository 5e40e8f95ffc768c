WITH held AS (
    SELECT * FROM (${known_loans}) WHERE customer_id IS NOT NULL
), openings AS (
    SELECT loan_id, customer_id, loan_start_date FROM held WHERE snapshot_date = loan_start_date
), known AS (
    SELECT start.customer_id, start.loan_start_date,
        count(DISTINCT held.loan_id) AS prior_loans,
        count(DISTINCT held.loan_id) FILTER (dpd >= 30) AS prior_bad_loans,
        max(dpd) AS prior_max_dpd,
        coalesce(sum(balance::DOUBLE) FILTER (snapshot_date = start.loan_start_date - INTERVAL 1 MONTH), 0)
            AS prior_balance
    FROM (SELECT DISTINCT customer_id, loan_start_date FROM openings) AS start
    LEFT JOIN held ON held.customer_id = start.customer_id AND held.snapshot_date < start.loan_start_date
    GROUP BY ALL
)
SELECT * FROM openings JOIN known USING (customer_id, loan_start_date)
