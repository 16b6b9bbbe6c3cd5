"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import stage


def _towards_least(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, link to the least node around it.

    Links point from the larger node ``a`` to the smaller ``b``. The least neighbour is an aggregate, so a node
    with very many links is summed up before it is shuffled, and the join back can be split by Spark.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a")
    return small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the least node reachable from it, for every node that has a link to another.

    Links of a node to itself, nulls and repeated links change nothing; no links give no rows. Each round is
    written to the shared folder; the number of rounds grows with the logarithm of the longest chain.
    """
    now = stage(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b")).distinct(), "links")
    mark = None
    while True:
        count = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(count) == mark or not count[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = tuple(count)
        now = stage(_towards_least(now), "links")
