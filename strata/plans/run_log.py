"""Reports over the log of repair runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table


def repair_counts(runs: DataFrame) -> DataFrame:
    """Repairs of every customer in every month, 0 where there are none, and per month over all customers.

    The rows of a month's total have no customer. Months are few, so they travel as one array and each customer is
    expanded by it.
    """
    counts = runs.groupBy("customer_code", "run_month").agg(F.count("*").alias("total_records"))
    months = runs.select(F.collect_set("run_month").alias("months")).scalar()
    asked = runs.select("customer_code").distinct().select("customer_code", F.explode(months).alias("run_month"))
    each = asked.join(counts, ["customer_code", "run_month"], "left").select(
        "customer_code", "run_month", F.coalesce("total_records", F.lit(0)).cast("bigint").alias("total_records"))
    totals = counts.groupBy("run_month").agg(F.sum("total_records").alias("total_records"))
    return each.unionByName(totals.select(F.lit(None).cast("string").alias("customer_code"), "run_month", "total_records"))


def session_run_objects(runs: DataFrame) -> DataFrame:
    """Per calling session, the runs it started as one array of objects in order of time, then log id."""
    run = F.struct(
        (F.col("parent_session_id") == F.col("current_session_id")).alias("is_same_session"), "parent_session_id",
        F.col("current_session_id").alias("child_session_id"), "customer_code", "run_month",
        F.col("total_records").alias("total_assets"), F.col("current_query_id").alias("customer_query_id"),
        F.col("parent_query_id").alias("proc_query_id"))
    ordered = F.array_sort(F.collect_list(F.struct("created_at", "event_log_id", run.alias("run"))))
    return runs.groupBy("parent_session_id").agg(F.transform(ordered, lambda x: x["run"]).alias("runs"))


def repair_counts_at(spark: SparkSession, base: str) -> DataFrame:
    return repair_counts(read_table(spark, base, "run_log"))


def session_run_objects_at(spark: SparkSession, base: str) -> DataFrame:
    return session_run_objects(read_table(spark, base, "run_log"))


REPAIR_COUNTS_SQL = """
SELECT c.customer_code, m.run_month, count(r.event_log_id) AS total_records
FROM (SELECT DISTINCT customer_code FROM run_log) c CROSS JOIN (SELECT DISTINCT run_month FROM run_log) m
LEFT JOIN run_log r ON r.customer_code = c.customer_code AND r.run_month = m.run_month GROUP BY ALL
UNION ALL
SELECT NULL, run_month, count(*) FROM run_log GROUP BY run_month
"""
