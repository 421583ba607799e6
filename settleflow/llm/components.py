"""Connected components of a graph given as a table of links.

Alternates two steps that hang every node onto the smallest neighbour it knows,
until only stars remain. Each step is a grouped minimum, combined before the
shuffle, and a join back onto the links, which Spark can split where one node
has a large share of them. No node's neighbours are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settleflow.llm.work import written


def _mark(links: DataFrame) -> tuple:
    """Count and order-free digest of the links; equal for equal link sets."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 1))")).first())


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that a link names; the component is its smallest node.

    Links may repeat, run either way or join a node with itself; those with a null end are ignored.
    """
    links = written(
        links.where(F.col(left).isNotNull() & F.col(right).isNotNull())
        .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct(), "links")
    loops = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = links.where("a > b")
    mark = None
    while mark != (mark := _mark(links)):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "links")
        links = written(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .distinct(), "links")
        least = written(links.groupBy("a").agg(F.min("b").alias("least")), "links")
        joined = links.join(least, "a")
        links = written(joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return members.unionByName(centres).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
