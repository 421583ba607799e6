-- Every distinct event with its customer's stored row, if any.
WITH events AS (SELECT DISTINCT seq, customer_id FROM order_log WHERE customer_id IS NOT NULL)
SELECT e.seq, e.customer_id, c.id IS NOT NULL AS found,
       c.first_name, c.last_name, c.address, c.amount_available, c.amount_reserved
FROM events e LEFT JOIN customer_accounts c ON c.id = e.customer_id
