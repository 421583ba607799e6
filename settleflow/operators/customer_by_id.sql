-- Customers whose id is named as a target by any edit request.
SELECT * FROM customer_accounts
WHERE id IN (SELECT target_id FROM account_edits WHERE target_id IS NOT NULL)
