"""Partition counts for CPU-heavy work.

Adaptive execution merges small shuffle partitions by bytes. That suits cheap
columnar work, but parsing JSON or running regular expressions over a few
megabytes of large documents is CPU-bound: merged into one partition it runs
on one core. Jobs that parse documents hash-partition on their key with an
explicit partition count, which adaptive execution keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def work_partitions(df: DataFrame) -> int:
    """Shuffle partitions, but at least the number of cores available to the session."""
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition on ``keys`` into ``work_partitions`` parts.

    A following aggregation or window on the same keys reuses this
    partitioning, so this replaces that operator's shuffle rather than adding
    one. Spark drops a repartition that repeats its input's partitioning, so
    to spread rows after a keyed step, partition on a different key set.
    """
    return df.repartition(work_partitions(df), *keys)
