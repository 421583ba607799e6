-- Logged ROLLBACKs refused by another named side return the held quantity to the free balance.
WITH rollbacks AS (
    SELECT DISTINCT * FROM order_log
    WHERE status = 'ROLLBACK' AND source IS NOT NULL AND source <> 'PAYMENT' AND customer_id IS NOT NULL
),
released AS (
    SELECT customer_id AS id, SUM(COALESCE(price, 0)) AS s FROM rollbacks GROUP BY customer_id
)
SELECT c.id, c.first_name, c.last_name, c.address, c.amount_available + COALESCE(released.s, 0) AS amount_available, c.amount_reserved - COALESCE(released.s, 0) AS amount_reserved
FROM customer_accounts c LEFT JOIN released ON released.id = c.id
