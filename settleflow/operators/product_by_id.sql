-- Products whose id is named as a target by any edit request.
SELECT * FROM product_stock
WHERE id IN (SELECT target_id FROM stock_edits WHERE target_id IS NOT NULL)
