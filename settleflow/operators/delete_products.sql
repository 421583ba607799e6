-- The product table without the rows named by DELETE requests.
SELECT * FROM product_stock
WHERE id NOT IN (SELECT target_id FROM stock_edits WHERE method = 'DELETE' AND target_id IS NOT NULL)
