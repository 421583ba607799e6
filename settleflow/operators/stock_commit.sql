-- Logged CONFIRMED verdicts spend the held quantity of each entity.
WITH verdicts AS (
    SELECT DISTINCT * FROM order_log WHERE status = 'CONFIRMED' AND product_id IS NOT NULL
),
spent AS (
    SELECT product_id AS id, SUM(COALESCE(product_count, 0)) AS s FROM verdicts GROUP BY product_id
)
SELECT c.id, c.code, c.name, c.color, c.available_items, c.reserved_items - COALESCE(spent.s, 0) AS reserved_items
FROM product_stock c LEFT JOIN spent ON spent.id = c.id
