-- The customer table without the rows named by DELETE requests.
SELECT * FROM customer_accounts
WHERE id NOT IN (SELECT target_id FROM account_edits WHERE method = 'DELETE' AND target_id IS NOT NULL)
