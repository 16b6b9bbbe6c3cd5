"""Data-quality checks: required values, unique keys and references.

Each check is one aggregate or one anti join, so it runs in a single pass and
never collects offending rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: its lower-case name and the number of NULL values."""
    cols = list(cols or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                      for i, c in enumerate(cols)])
    return counts.select(F.inline(pairs))


def failing_not_null(df: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-null keys that occur more than once, with their counts."""
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def rows_with_duplicate_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose non-null key occurs in more than one row."""
    dup = duplicate_keys(df, keys).select(*keys)
    return df.join(dup, list(keys), "left_semi")


def orphans(child: DataFrame, parent: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Child rows with non-null keys that have no parent row."""
    cond = None
    p = parent.select(*[F.col(pk).alias(f"_p{i}") for i, (_, pk) in enumerate(on)]).distinct()
    for i, (ck, _) in enumerate(on):
        c = F.col(ck) == F.col(f"_p{i}")
        cond = c if cond is None else cond & c
    present = child
    for ck, _ in on:
        present = present.filter(F.col(ck).isNotNull())
    return present.join(p, cond, "left_anti")
