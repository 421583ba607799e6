-- Logged CONFIRMED verdicts spend the held quantity of each entity.
WITH verdicts AS (
    SELECT DISTINCT * FROM order_log WHERE status = 'CONFIRMED' AND customer_id IS NOT NULL
),
spent AS (
    SELECT customer_id AS id, SUM(COALESCE(price, 0)) AS s FROM verdicts GROUP BY customer_id
)
SELECT c.id, c.first_name, c.last_name, c.address, c.amount_available, c.amount_reserved - COALESCE(spent.s, 0) AS amount_reserved
FROM customer_accounts c LEFT JOIN spent ON spent.id = c.id
