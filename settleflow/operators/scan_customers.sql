SELECT * FROM customer_accounts
