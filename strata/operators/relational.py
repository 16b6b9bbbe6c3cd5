"""Relational building blocks: latest row per key, dense numbering, subtotal levels.

Each is a composition of built-in DataFrame operators, so Catalyst plans it
and whole-stage code generation covers it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir


def small_dimension(df: DataFrame) -> DataFrame:
    """Broadcast a dimension whose size is fixed by its definition (nation, region).

    Tables that grow with the data are never hinted; Spark and AQE broadcast
    them only when their measured size is under the broadcast threshold.
    """
    return F.broadcast(df)


def grouping_level(cols: Sequence[str]) -> Column:
    """Bit mask of rolled-up columns over a subset of the grouping keys.

    With columns (a, b, c) the value is 4*grouping(a) + 2*grouping(b) + grouping(c),
    so the sets (a, b, c), (a, b), (a) and () give 0, 1, 3 and 7.
    """
    n = len(cols)
    level = F.lit(0)
    for i, c in enumerate(cols):
        level = level + F.grouping(c).cast("int") * F.lit(1 << (n - 1 - i))
    return level


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (newest first when descending).

    Planned as a window with a group limit, so each key's rows are sorted once
    and only the winner leaves the task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def _ranged(df: DataFrame, sort_cols: list[Column]) -> DataFrame:
    """Range-partition and sort ``df``, tag each row with its partition and position, and materialise it.

    The partition sizes and the row positions must come from the same
    partitioning. Range bounds are sampled when the exchange runs, so two
    separate evaluations (which Spark may plan when the readers prune
    different columns) could disagree; a reliable checkpoint in the shared
    folder fixes one result for both readers and survives executor loss.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    ranged = (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    return ranged.checkpoint(eager=True)


def _partition_offsets(ranged: DataFrame, weight: Column) -> DataFrame:
    """Per partition, the total weight of all earlier partitions (one row per partition)."""
    totals = ranged.groupBy("_pid").agg(F.sum(weight).alias("_t"))
    return totals.select("_pid", F.coalesce(
        F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))


def dense_sequence(df: DataFrame, order: Sequence[Column], name: str = "seq", start: int = 1) -> DataFrame:
    """Number rows 1..n with no gaps in a total order, without a single-partition window.

    The frame is range-partitioned on the order and sorted within partitions;
    a row's number is its position in its partition plus the row count of all
    earlier partitions. The offsets table has one row per partition, so its
    broadcast is bounded by the partition count, not by the data.
    """
    ranged = _ranged(df, list(order))
    offsets = _partition_offsets(ranged, F.lit(1))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint"))
            .drop("_pid", "_pos", "_offset"))


def running_total(df: DataFrame, order: Sequence[Column], value: str, name: str = "running_total") -> DataFrame:
    """Cumulative sum of ``value`` in a total ``order``, without a single-partition window.

    Each range partition sums locally in order and adds the total of all
    earlier partitions (a table of one row per partition, so its broadcast is
    bounded by the partition count).
    """
    ranged = _ranged(df, list(order))
    local = F.sum(value).over(Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0))
    offsets = _partition_offsets(ranged, F.col(value))
    return (ranged.withColumn("_local", local)
            .join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_pos", "_local", "_offset"))


def lookup_or_all(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value``, or every row when none matches.

    The match count is an uncorrelated scalar subquery (one aggregate over
    the table), so the decision stays inside the plan. A NULL value returns
    no rows.
    """
    if value is None:
        return df.filter(F.lit(False))
    hit = F.col(key) == F.lit(value)
    matches = df.agg(F.count_if(hit)).scalar()
    return df.filter(hit | (matches == 0))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str],
                  name: str = "previous") -> DataFrame:
    """Every row with ``cols`` of the row before it, within equal ``keys``, as the struct ``name``; NULL for the first.

    Rows are range-partitioned over keys and order together, so one key with very many rows spreads over tasks.
    What a partition's first rows need from the partition before it is one row per partition. With a descending
    ``order`` this gives the next row.
    """
    ranged = _ranged(df, [*[F.asc_nulls_first(k) for k in keys], *order])
    row = F.struct(*keys, *cols)
    last = ranged.groupBy("_pid").agg(F.max_by(row, "_pos").alias("_row"))
    before = last.select("_pid", F.lag("_row").over(Window.orderBy("_pid")).alias("_before"))
    here = F.lag(row).over(Window.partitionBy("_pid").orderBy("_pos"))
    joined = ranged.withColumn("_here", here).join(F.broadcast(before), "_pid")
    found = F.coalesce("_here", "_before")
    same = found.isNotNull()
    for key in keys:
        same = same & found[key].eqNullSafe(F.col(key))
    return joined.withColumn(name, F.when(same, F.struct(*[found[c].alias(c) for c in cols]))).drop(
        "_pid", "_pos", "_here", "_before")
