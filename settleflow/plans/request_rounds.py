"""Order requests taken into a settlement that goes on: each round opens with what the round before left.

The folder of a running settlement holds the intake's orders (``batches``), the
orders table (``orders``) and, for every round, its verdicts, answers and
closing customer and product tables. A round counts once its line in ``rounds``
is written, which happens last; what an interrupted round left is never read,
and its orders are settled again. Round 0 is the settlement of the order log.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.functions.verdict import verdict_source, verdict_status
from settleflow.operators import intake
from settleflow.plans.daily import hot_entities_by_day, settlement_days, utc_day
from settleflow.plans.settlement import burst_settlement, settled_tables
from settleflow.schemas import CUSTOMERS, ORDERS_TABLE, PRODUCTS, VERDICTS
from settleflow.sources import sinks

_ROUNDS = "round int, folder string"
_ANSWERS = ("seq long, day date, request_id string, id long, payment_reply string, stock_reply string, "
            "status string, source string")


def finished_rounds(spark: SparkSession, out: str) -> list[str]:
    """The folders of all finished rounds below ``out``, in order."""
    path = os.path.join(out, "rounds")
    if not sinks.folder_exists(spark, path):
        return []
    return [os.path.join(out, r["folder"]) for r in spark.read.schema(_ROUNDS).parquet(path).orderBy("round").collect()]


def closing_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The customer and product tables that a round left."""
    return (spark.read.schema(CUSTOMERS).parquet(os.path.join(folder, "customer_accounts")),
            spark.read.schema(PRODUCTS).parquet(os.path.join(folder, "product_stock")))


def _settle(spark: SparkSession, events: DataFrame, tables: tuple[DataFrame, DataFrame], out: str, number: int,
            hot: dict[str, list[int]] | None = None) -> str:
    """Settle ``events`` on top of ``tables`` as round ``number`` and return the round's folder."""
    name = f"round-{number:05d}-{uuid.uuid4().hex[:8]}"
    folder = os.path.join(out, name)
    settled = burst_settlement(events, *tables, materialize=True, hot=hot)
    verdicts = sinks.write_snapshot(settled.verdicts.select(*VERDICTS.fieldNames()), os.path.join(folder, "verdicts"),
                                    sort_by=None)
    if number:
        sinks.write_snapshot(_answers(events, settled.payment_replies(), settled.stock_replies()),
                             os.path.join(folder, "answers"), sort_by="seq")
        sinks.append_new_keys(verdicts.select(*ORDERS_TABLE.fieldNames()), os.path.join(out, "orders"), "id")
    closing = settled_tables(*tables, settled.payment_fold, settled.stock_fold, verdicts)
    for table, part in zip(closing, ("customer_accounts", "product_stock"), strict=True):
        sinks.write_snapshot(table, os.path.join(folder, part))
    settled.release()
    spark.createDataFrame([(number, name)], _ROUNDS).coalesce(1).write.mode("append").parquet(os.path.join(out, "rounds"))
    return folder


def _answers(orders: DataFrame, payment_replies: DataFrame, stock_replies: DataFrame) -> DataFrame:
    """Both replies to every order and the verdict they call for; without both replies there is none."""
    answers = orders.select("seq", utc_day(F.col("ts")).alias("day"), "request_id", "id")
    for name, replied in (("payment_reply", payment_replies), ("stock_reply", stock_replies)):
        answers = answers.join(replied.select("seq", F.col("status").alias(name)), "seq", "left")
    pay, stock = F.col("payment_reply"), F.col("stock_reply")
    both = pay.isNotNull() & stock.isNotNull()
    return answers.select("*", F.when(both, verdict_status(pay, stock)).alias("status"),
                          F.when(both, verdict_source(pay, stock)).alias("source"))


def settle_requests(spark: SparkSession, requests: DataFrame, order_log: DataFrame, customers: DataFrame,
                    products: DataFrame, out: str, *, by_day: bool) -> DataFrame:
    """Number the requests that ``out`` doesn't know yet, settle them, and return the answers to all requests so far.

    The first call settles the order log. Waiting orders then form one round, or one for each UTC date of their
    arrival, in date order; within a round all are decided before its verdicts apply. Orders that arrive for a
    date already settled get a round of their own after it. Answers once given never change.
    """
    rounds = finished_rounds(spark, out)
    if not rounds:
        rounds = [_settle(spark, order_log, (customers, products), out, 0)]
    intake.submit(spark, requests, order_log, out)
    waiting = intake.submitted(spark, out)
    if len(rounds) > 1:
        waiting = waiting.join(read_answers(spark, rounds).select("seq"), "seq", "left_anti")
    if by_day:
        hot = hot_entities_by_day(waiting)
        parts = [(waiting.where(utc_day(F.col("ts")) == F.lit(day)), hot.get(day, {})) for day in settlement_days(waiting)]
    else:
        parts = [] if waiting.isEmpty() else [(waiting, None)]
    for events, known in parts:
        rounds.append(_settle(spark, events, closing_tables(spark, rounds[-1]), out, len(rounds), known))
    return read_answers(spark, rounds).where(F.col("request_id").isNotNull()).drop("seq")


def read_answers(spark: SparkSession, rounds: list[str]) -> DataFrame:
    """The answers of the given rounds; round 0, the order log, has none."""
    if len(rounds) < 2:
        return spark.createDataFrame([], _ANSWERS)
    return spark.read.schema(_ANSWERS).parquet(*[os.path.join(folder, "answers") for folder in rounds[1:]])
