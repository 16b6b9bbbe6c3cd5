"""Procedural jobs re-expressed as set-based Spark jobs.

The source procedures loop over cursors, issue one statement per row, or run
statements concurrently and add their results. Each becomes one plan here:

* ``settings_violations``: settings outside their limits with the owner,
  instead of a per-row lookup inside a cursor;
* ``multi_table_total``: one union and one sum over period tables, instead of
  concurrent per-table cursors;
* ``repair_counts``: one grouped count left-joined from the requested
  customers, instead of one count query per customer;
* ``error_log``: rejected rows appended to an error table with their job,
  time, user and session, instead of one insert per caught exception.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import ntz
from strata.operators.relational import dense_sequence
from strata.session import RunContext, existing_table

# Settings limits: name -> (lower bound, upper bound); a value outside raises a violation.
SETTING_LIMITS = {"s1": (5, None), "s2": (None, 500)}
PLATE_PATTERN = r"^[A-Z]{3}[0-9]{5}$"


def settings_violations(settings: DataFrame, owners: DataFrame, as_of: date) -> DataFrame:
    """Settings below or above their limits, with the owning employee and a check date.

    ``settings``: (vm_id, vm_setting, value); ``owners``: (emp_id, vm_id), whose
    vm_id may be text, so keys are compared as text. Of several owners the least id counts.
    """
    bad = F.lit(False)
    for name, (low, high) in SETTING_LIMITS.items():
        cond = F.col("vm_setting") == name
        if low is not None:
            bad = bad | (cond & (F.col("value") < low))
        if high is not None:
            bad = bad | (cond & (F.col("value") > high))
    flagged = settings.filter(bad)
    own = owners.groupBy(F.col("vm_id").cast("string").alias("_vm")).agg(F.min("emp_id").alias("owner"))
    return (flagged.join(own, flagged["vm_id"].cast("string") == own["_vm"], "left")
            .select("vm_id", "vm_setting", "value", "owner", F.lit(as_of).cast("date").alias("checked_on")))


def multi_table_total(tables: Sequence[DataFrame], amount: str = "order_amount") -> DataFrame:
    """Sum an amount across period tables in one pass (NULL amounts are skipped)."""
    union = None
    for t in tables:
        part = t.select(F.col(amount).alias("_amount"))
        union = part if union is None else union.unionByName(part)
    return union.agg(F.sum("_amount").alias("total_amount"))


def repair_counts(repairs: DataFrame, customers: Sequence[str], month: date, valid_only: bool = False) -> DataFrame:
    """Repairs per requested customer in one month; 0 for a customer with none.

    With ``valid_only`` only plates of three capital letters and five digits count.
    """
    rows = repairs.filter(F.col("run_month") == F.lit(month).cast("date"))
    if valid_only:
        rows = rows.filter(F.col("car").rlike(PLATE_PATTERN))
    counts = rows.filter(F.col("customer_code").isin(list(customers))).groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("repairs"))
    wanted = repairs.sparkSession.createDataFrame([(c,) for c in customers], "customer_code string")
    return wanted.join(counts, "customer_code", "left").select(
        "customer_code", F.coalesce("repairs", F.lit(0)).cast("bigint").alias("repairs"))


def error_log(rejects: DataFrame, job: str, ctx: RunContext, first_id: int = 1,
              order: Sequence[str] = ("file_name", "file_row_number")) -> DataFrame:
    """Classified error entries with an id, job, time, user and session, ready to append.

    Ids continue from ``first_id`` (the stored maximum plus one) in ``order``.
    """
    base = rejects if "error_job" in rejects.columns else rejects.withColumn("error_job", F.lit(job))
    entries = base.withColumns({
        "error_timestamp": ntz(ctx.as_of),
        "error_user": F.lit(ctx.user),
        "error_session_id": F.lit(ctx.session_id),
    })
    numbered = dense_sequence(entries, [F.asc_nulls_last(c) for c in order], name="_n")
    return numbered.withColumn("error_id", (F.col("_n") + F.lit(first_id - 1)).cast("bigint")).drop("_n")


def append_error_log(rejects: DataFrame, path: str, job: str, ctx: RunContext) -> int:
    """Append classified entries to the error-log table at ``path``; ids continue from its maximum."""
    spark = rejects.sparkSession
    existing = existing_table(spark, path)
    first_id = 1 if existing is None else (existing.agg(F.max("error_id")).first()[0] or 0) + 1
    error_log(rejects, job, ctx, first_id).write.mode("append").parquet(path)
    return spark.read.parquet(path).count()
