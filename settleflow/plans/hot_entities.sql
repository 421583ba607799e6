-- Events per customer and per product (copies once) and their share of the side's events.
WITH events AS (SELECT DISTINCT * FROM order_log),
pay AS (SELECT customer_id AS entity_id, count(*) AS events FROM events WHERE customer_id IS NOT NULL GROUP BY 1),
stk AS (SELECT product_id AS entity_id, count(*) AS events FROM events WHERE product_id IS NOT NULL GROUP BY 1)
SELECT 'PAYMENT' AS ledger, entity_id, events, events / (SELECT sum(events) FROM pay) AS share FROM pay
UNION ALL
SELECT 'STOCK' AS ledger, entity_id, events, events / (SELECT sum(events) FROM stk) AS share FROM stk
