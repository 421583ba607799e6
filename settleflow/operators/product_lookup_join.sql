-- Every distinct event with its product's stored row, if any.
WITH events AS (SELECT DISTINCT seq, product_id FROM order_log WHERE product_id IS NOT NULL)
SELECT e.seq, e.product_id, p.id IS NOT NULL AS found,
       p.code, p.name, p.color, p.available_items, p.reserved_items
FROM events e LEFT JOIN product_stock p ON p.id = e.product_id
