"""Table changes as DataFrame transforms, and small table utilities.

Parquet tables do not support in-place ``UPDATE`` or ``DELETE``, so each change
is a transform of the current rows whose result is written as a new version
(see ``versions``). Row counts that procedural code reads after a statement
(rows updated, whether any was found) come from one aggregate, never from a
driver loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, sets: Mapping[str, Column]) -> DataFrame:
    """Conditional update: columns in ``sets`` take new values where ``cond`` holds.

    Adds ``_updated`` so callers can count the changed rows (``change_counts``).
    """
    hit = F.coalesce(cond, F.lit(False))
    out = df.withColumn("_updated", hit)
    return out.withColumns({c: F.when(F.col("_updated"), v).otherwise(F.col(c)) for c, v in sets.items()})


def change_counts(updated: DataFrame) -> DataFrame:
    """Rows changed and whether any row was found (row-count, found, not-found)."""
    return updated.agg(F.count_if("_updated").alias("rows_changed")).select(
        "rows_changed", (F.col("rows_changed") > 0).alias("found"), (F.col("rows_changed") == 0).alias("not_found"))


def update_by_key(df: DataFrame, changes: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Apply many single-key updates in one pass; a matched change may set a value to NULL.

    ``changes`` must hold at most one row per key (check with
    ``quality.duplicate_keys``).
    """
    renamed = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_matched"))
    joined = df.join(renamed, list(keys), "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = joined.withColumns({c: F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in cols})
    return out.withColumn("_updated", matched).drop("_matched", *[f"_new_{c}" for c in cols])


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove the rows where ``cond`` is true (NULL keeps the row)."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill columns a source omitted with constants, the run time, user or session."""
    return df.withColumns({c: v for c, v in defaults.items() if c not in df.columns})


def add_column_backfill(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column and compute it for every existing row."""
    return df.withColumn(name, expr)


def conform_columns(df: DataFrame, schema: Sequence[tuple[str, str]], by_name: bool = True,
                    truncate: bool = False) -> DataFrame:
    """Match source columns to a target schema by case-insensitive name or by position.

    Strings longer than a ``varchar(n)`` target are truncated when ``truncate``
    is set; otherwise they become NULL and ``_too_long`` flags the row.
    """
    lookup = {c.lower(): c for c in df.columns}
    cols, too_long = [], F.lit(False)
    for i, (name, dtype) in enumerate(schema):
        src = F.col(lookup[name.lower()]) if by_name else F.col(df.columns[i])
        if dtype.lower().startswith("varchar("):
            width = int(dtype[8:-1])
            text = src.cast("string")
            too_long = too_long | F.coalesce(F.length(text) > width, F.lit(False))
            value = F.substring(text, 1, width) if truncate else F.when(F.length(text) <= width, text)
        else:
            value = src.try_cast(dtype)
        cols.append(value.alias(name))
    return df.select(*cols, too_long.alias("_too_long"))


def publish_projection(df: DataFrame, allowed: Mapping[str, Column], path: str) -> DataFrame:
    """Write an allow-listed projection for sharing (for example a name out of a JSON column)."""
    out = df.select(*[expr.alias(name) for name, expr in allowed.items()])
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def list_stage(files: DataFrame, prefix: str = "", pattern: str | None = None,
               size_limit: int | None = None) -> DataFrame:
    """File manifest narrowed by prefix and anchored pattern, optionally within a byte budget.

    The byte budget keeps files in name order while the running total of
    their sizes stays within ``size_limit``; the running total is computed
    without gathering the manifest into one task.
    """
    from strata.operators.relational import running_total

    m = files.select("file_name", "last_modified", F.octet_length("content").alias("size"))
    m = m.filter(F.col("file_name").startswith(prefix))
    if pattern:
        m = m.filter(F.col("file_name").rlike(f"^(?:{pattern})$"))
    if size_limit is not None:
        m = running_total(m, [F.col("file_name")], "size", "_running")
        m = m.filter(F.col("_running") <= size_limit).drop("_running")
    return m


def assign_ids(df: DataFrame, order: Sequence[Column], start: int = 1, step: int = 1,
               name: str = "id") -> DataFrame:
    """Identity-style keys: ``start``, ``start+step``, ... in ``order`` (continue from a stored maximum)."""
    from strata.operators.relational import dense_sequence

    seq = dense_sequence(df, order, name="_seq")
    return seq.withColumn(name, (F.lit(start) + (F.col("_seq") - 1) * F.lit(step)).cast("bigint")).drop("_seq")


def scan_table(spark: SparkSession, name: str, params: Mapping[str, object] | None = None,
               where: str | None = None) -> DataFrame:
    """Scan a table whose name and filter values arrive at run time, with bound parameters."""
    query = "SELECT * FROM IDENTIFIER(:_table)" + (f" WHERE {where}" if where else "")
    return spark.sql(query, args={"_table": name, **(params or {})})
