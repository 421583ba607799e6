"""Turn a payment reply and a stock reply into the order's verdict.

Statuses are compared exactly (case and spaces matter):

=========  =========  ===========  =========
payment    stock      status       source
=========  =========  ===========  =========
ACCEPT     ACCEPT     CONFIRMED    null
REJECT     REJECT     REJECTED     null
REJECT     other      ROLLBACK     PAYMENT
other      REJECT     ROLLBACK     STOCK
any other non-null pair  null      null
=========  =========  ===========  =========

``source`` names the side that refused, so the other side releases its hold.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def verdict_status(payment: Column, stock: Column) -> Column:
    return (
        F.when((payment == "ACCEPT") & (stock == "ACCEPT"), F.lit("CONFIRMED"))
        .when((payment == "REJECT") & (stock == "REJECT"), F.lit("REJECTED"))
        .when((payment == "REJECT") | (stock == "REJECT"), F.lit("ROLLBACK"))
    )


def verdict_source(payment: Column, stock: Column) -> Column:
    return (
        F.when((payment == "REJECT") & (stock == "REJECT"), F.lit(None).cast("string"))
        .when(payment == "REJECT", F.lit("PAYMENT"))
        .when(stock == "REJECT", F.lit("STOCK"))
    )
