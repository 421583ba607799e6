-- Logged ROLLBACKs refused by another named side return the held quantity to the free balance.
WITH rollbacks AS (
    SELECT DISTINCT * FROM order_log
    WHERE status = 'ROLLBACK' AND source IS NOT NULL AND source <> 'STOCK' AND product_id IS NOT NULL
),
released AS (
    SELECT product_id AS id, SUM(COALESCE(product_count, 0)) AS s FROM rollbacks GROUP BY product_id
)
SELECT c.id, c.code, c.name, c.color, c.available_items + COALESCE(released.s, 0) AS available_items, c.reserved_items - COALESCE(released.s, 0) AS reserved_items
FROM product_stock c LEFT JOIN released ON released.id = c.id
