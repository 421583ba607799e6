"""Structured Streaming versions of the ledgers, the reply join and the order-state view."""
