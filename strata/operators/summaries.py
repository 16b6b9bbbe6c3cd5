"""Exact summaries of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import running_total

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_summary(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group ``n``, ``mean``, ``stddev`` (sample), ``min``, exact quartiles and ``max`` of a column without nulls.

    Equal values are counted first and sorted by range over all groups. Running counts then tell which value stands
    at which position of its group, so the values of one very large group are spread over many tasks. Null keys
    form a group of their own.
    """
    counts = df.groupBy(*keys, F.col(value).alias("_value")).agg(F.count("*").alias("_count"))
    order = [F.asc_nulls_first(c) for c in (*keys, "_value")]
    placed = running_total(counts, order, "_count", "_until")
    value, count, n = F.col("_value"), F.col("_count"), F.col("n")
    groups = placed.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(
        F.min(F.col("_until") - count).alias("_first"), F.sum("_count").alias("n"),
        (F.sum(value * count) / F.sum("_count")).alias("mean"))
    rows = placed.join(groups, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    until = F.col("_until") - F.col("_first")  # values of the group up to this one, itself included

    def at(position: Column) -> Column:
        return F.max(F.when((until - count <= position) & (position < until), value))

    ends = []
    for name, share in QUARTILES.items():
        low = F.floor((n - 1) * share)
        ends += [at(low).alias(f"_{name}_low"), at(F.least(low + 1, n - 1)).alias(f"_{name}_high")]
    found = rows.groupBy(*keys, "n", "mean").agg(
        F.min("_value").alias("min"), F.max("_value").alias("max"), F.sum(count * F.pow(value - F.col("mean"), 2)).alias("_squares"), *ends)

    def quartile(name: str, share: float) -> Column:
        part = (n - 1) * share - F.floor((n - 1) * share)
        return ((1 - part) * F.col(f"_{name}_low") + part * F.col(f"_{name}_high")).alias(name)

    return found.select(*keys, "n", "mean", F.when(n > 1, F.sqrt(F.col("_squares") / (n - 1))).alias("stddev"), "min",
                        *[quartile(*q) for q in QUARTILES.items()], "max")
