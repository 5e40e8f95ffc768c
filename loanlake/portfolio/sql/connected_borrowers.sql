WITH RECURSIVE holdings AS (
    SELECT DISTINCT loan_id, customer_id FROM loan_daily WHERE loan_id != '' AND customer_id != ''
), links AS (
    SELECT DISTINCT one.customer_id, other.customer_id AS neighbour
    FROM holdings AS one JOIN holdings AS other USING (loan_id)
), reachable(customer_id, member) AS (
    SELECT customer_id, customer_id FROM links GROUP BY customer_id HAVING min(neighbour) = customer_id
    UNION
    SELECT neighbour, member FROM reachable JOIN links USING (customer_id) WHERE member < neighbour
), grouped AS (
    SELECT customer_id, min(member) AS group_id FROM reachable GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_size, count(DISTINCT loan_id) AS group_loans
    FROM grouped JOIN holdings USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id, group_id, group_size, group_loans FROM grouped JOIN sizes USING (group_id)
