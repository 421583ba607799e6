"""Exact parallel settlement of hot customers and products.

The ledger rule is an ordered fold, so one entity's events normally run in
one task. An entity with more events than an average core has to process
would set the stage's duration, once they are many. Its reservations are decided in rounds instead,
each of them one running sum over all chunks of its events at once.

While some reservations are open, the free amount before any event lies between
two bounds. The lower one takes every open reservation before it as accepted,
the upper one takes them all as rejected (the other way round for negative
quantities, which add to the free amount). A reservation that fits the lower
bound is accepted for certain, one that exceeds the upper bound is rejected for
certain, and both tighten the bounds of the next round. The rounds go on while
each at least halves the open reservations or the quantity they ask for, so
their number grows with the logarithm of either. Whatever is open then goes
through one ordered pass, which carries a single number per entity. Balances
after every event are one last running sum over the decided events.

The events are written once, range-partitioned by entity and ``seq``, so chunks
hold about equally many rows. Running sums add up inside the chunks in parallel;
only one small row per chunk and entity is summed up across them.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settleflow.sources.workspace import stored

# The ordered pass runs on executors; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMMIT, RELEASE, RESERVE = 2, 3, 1
ACCEPT, REJECT = 1, 2


#: One ordered pass takes less than a second for as many events, which is no longer than the rounds take.
WORTH_ROUNDS = 100_000


def hot_threshold(spark: SparkSession, total: int) -> int:
    """Events above which an entity is hot: one core's share of ``total``, if that is worth rounds of its own."""
    return max(total // max(spark.sparkContext.defaultParallelism, 1), WORTH_ROUNDS)


def hot_keys(events: DataFrame) -> list[int]:
    """Keys (column ``_k``) with more events than an average core has to process.

    There are fewer of them than cores, whatever the input.
    """
    counts = events.groupBy("_k").agg(F.count(F.lit(1)).alias("n")).persist()
    total, most = counts.agg(F.sum("n"), F.max("n")).first()
    least = hot_threshold(events.sparkSession, total or 0)
    keys = [row["_k"] for row in counts.where(F.col("n") > least).collect()] if (most or 0) > least else []
    counts.unpersist()
    return keys


def hot_keys_by(events: DataFrame, group: str) -> dict[object, list[int]]:
    """The hot keys of each value of ``group``, such as a day, that has any; there are few values."""
    counts = events.where(F.col("_k").isNotNull()).groupBy(group, "_k").agg(F.count(F.lit(1)).alias("n"))
    sums = counts.groupBy(group).agg(F.sum("n").alias("total"), F.max("n").alias("most")).collect()
    least = {row[group]: hot_threshold(events.sparkSession, row["total"]) for row in sums}
    crowded = [row[group] for row in sums if row["most"] > least[row[group]]]
    found: dict[object, list[int]] = {}
    if crowded:
        for row in counts.where(F.col(group).isin(crowded) & (F.col("n") > min(least[g] for g in crowded))).collect():
            if row["n"] > least[row[group]]:
                found.setdefault(row[group], []).append(row["_k"])
    return found


def _with_sums_before(rows: DataFrame, **amounts: Column) -> DataFrame:
    """``rows`` with, for each named amount, its sum over the entity's earlier rows."""
    zero = F.lit(0).cast("long")
    rows = rows.select("*", *[amount.alias(f"_of{name}") for name, amount in amounts.items()])
    chunks = rows.groupBy("_k", "_chunk").agg(*[F.sum(f"_of{name}").alias(name) for name in amounts])
    earlier = Window.partitionBy("_k").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        "_k", "_chunk", *[F.coalesce(F.sum(name).over(earlier), zero).alias(f"_to{name}") for name in amounts]
    )
    inside = Window.partitionBy("_k", "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each chunk and each entity that continues in it.
    return (
        rows.join(F.broadcast(offsets), ["_k", "_chunk"])
        .withColumns({
            name: F.col(f"_to{name}") + F.coalesce(F.sum(f"_of{name}").over(inside), zero) for name in amounts
        })
        .drop(*[f"{part}{name}" for name in amounts for part in ("_of", "_to")])
    )


def _decide_in_order(batches):
    """Decide reservations, sorted by entity and ``seq``, against ``_free`` less what was taken."""
    entity, taken = None, 0
    for batch in batches:
        fits = []
        columns = (batch.column(name).to_pylist() for name in ("_k", "_q", "_free"))
        for key, quantity, free in zip(*columns):
            if key != entity:
                entity, taken = key, 0
            fits.append(quantity <= free - taken)
            if fits[-1]:
                taken += quantity
        yield batch.set_column(batch.schema.get_field_index("_fits"), "_fits", pa.array(fits, type=pa.bool_()))


def _decided_reservations(events: DataFrame) -> list[DataFrame]:
    """All reservations among ``events`` with ``_fits``, as the tables of the rounds that decided them."""
    zero = F.lit(0).cast("long")
    is_open = F.col("_fits").isNull()
    rows = events.select(
        "*",
        F.col("_a0").alias("_free"),
        F.when(F.col("_act") == RELEASE, F.col("_q")).otherwise(zero).alias("_known"),
        F.when(F.col("_act") != RESERVE, True).alias("_fits"),
    )
    decided: list[DataFrame] = []
    before = None
    while True:
        asked = F.when(is_open, F.col("_q")).otherwise(zero)
        bounded = _with_sums_before(
            rows, _sure=F.col("_known"), _most=F.greatest(asked, zero), _least=F.least(asked, zero)
        ).where(is_open)
        free = F.col("_free") + F.col("_sure")
        verdict = F.when(F.col("_q") <= free - F.col("_most"), True).when(F.col("_q") > free - F.col("_least"), False)
        table = stored(
            bounded.select(*events.columns, free.alias("_free"), verdict.alias("_fits")), "hot-reservations"
        )
        left = table.where(is_open).agg(F.count(F.lit(1)), F.sum(F.abs("_q").cast("decimal(38,0)"))).collect()[0]
        if left[0] and before and 2 * left[0] > before[0] and 2 * left[1] > before[1]:
            # ``_free`` counts none of this table's reservations, so all of them take part.
            in_order = table.repartition("_k").sortWithinPartitions("_k", "seq")
            last = stored(in_order.mapInArrow(_decide_in_order, table.schema), "hot-reservations")
            return [*decided, last.drop("_free")]
        decided.append(table.where(~is_open).drop("_free"))
        if not left[0]:
            return decided
        before = left
        rows = table.where(is_open | F.col("_fits")).withColumn("_known", F.when(is_open, zero).otherwise(-F.col("_q")))


def settle_hot(events: DataFrame, openings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every event of hot entities with its reply and balances, and the closing balances.

    ``events`` has ``_k``, ``seq``, ``_act``, ``_q`` and any further columns;
    ``openings`` has ``_k``, ``_a0``, ``_r0`` for the same entities. Copies of one
    log record (same ``seq``) count once. The first result adds ``_reply``,
    ``_a``, ``_r`` and ``_found``; the second has the columns of ``openings``.
    """
    zero = F.lit(0).cast("long")
    # One opening for each hot entity, so fewer rows than cores.
    placed = stored(
        events.join(F.broadcast(openings), "_k", "left")
        .repartitionByRange("_k", "seq")
        .dropDuplicates(["_k", "seq"])
        .withColumn("_chunk", F.spark_partition_id()),
        "hot-events",
    )
    known = placed.where(F.col("_a0").isNotNull())
    settled = known.where(F.col("_act") != RESERVE).withColumn("_fits", F.lit(None).cast("boolean"))
    for table in _decided_reservations(known):
        settled = settled.unionByName(table)
    act, quantity = F.col("_act"), F.col("_q")
    freed = F.when(act == RELEASE, quantity).when(F.col("_fits"), -quantity).otherwise(zero)
    held = F.when(act.isin(COMMIT, RELEASE), -quantity).when(F.col("_fits"), quantity).otherwise(zero)
    balanced = _with_sums_before(settled, _freed=freed, _held=held).select(
        *events.columns,
        F.when(F.col("_fits"), ACCEPT).when(~F.col("_fits"), REJECT).otherwise(0).cast("byte").alias("_reply"),
        (F.col("_a0") + F.col("_freed") + freed).alias("_a"),
        (F.col("_r0") + F.col("_held") + held).alias("_r"),
        F.lit(True).alias("_found"),
    )
    unknown = placed.where(F.col("_a0").isNull()).select(
        *events.columns,
        F.lit(0).cast("byte").alias("_reply"),
        F.lit(None).cast("long").alias("_a"),
        F.lit(None).cast("long").alias("_r"),
        F.lit(False).alias("_found"),
    )
    changes = settled.groupBy("_k").agg(F.sum(freed).alias("_freed"), F.sum(held).alias("_held"))
    closings = openings.join(F.broadcast(changes), "_k", "left").select(
        "_k",
        (F.col("_a0") + F.coalesce("_freed", zero)).alias("_a0"),
        (F.col("_r0") + F.coalesce("_held", zero)).alias("_r0"),
    )
    return balanced.unionByName(unknown), closings
