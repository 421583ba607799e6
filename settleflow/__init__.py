"""settleflow: order settlement against customer balances and product stock on Spark.

Orders reserve money per customer and units per product in log order; the two
replies are joined within a time bound into a verdict (confirmed, rejected or
rolled back with the refusing side), and verdicts commit or release the holds.
Everything is a DataFrame operator on the public Spark API, in batch and with
Structured Streaming.
"""
