"""DataFrame operators: the ledger fold, the reply join, table edits and views."""
