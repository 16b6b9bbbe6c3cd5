"""Metered warehouse credits charged to the users whose queries ran in each hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import ntz
from strata.plans.usage import AS_OF
from strata.session import read_table

HOUR = timedelta(hours=1)


def clock_hours(start: Column, last: Column) -> Column:
    """The full clock hours from the one that holds ``start`` to the one that holds ``last``."""
    return F.sequence(F.date_trunc("hour", start).cast("timestamp_ntz"), F.date_trunc("hour", last).cast("timestamp_ntz"),
                      F.lit(HOUR))


def in_micros(time: Column) -> Column:
    return F.unix_micros(time.cast("timestamp"))


def running_time(hours: DataFrame, queries: DataFrame) -> DataFrame:
    """``micros`` that each user's queries ran within each metered hour, where that is more than 0.

    Intervals that overlap share a clock hour. Both sides are cut at clock hours and meet on warehouse and clock
    hour, an ordinary join on equal keys, which Spark also splits where one warehouse runs most queries.
    """
    metered = hours.select("warehouse_name", "start_time", F.explode(clock_hours(
        F.col("start_time"), F.col("start_time") + HOUR - timedelta(microseconds=1))).alias("clock_hour"))
    running = queries.select("warehouse_name", "user_name", "began", "ended", F.explode(clock_hours(
        F.col("began"), F.col("ended"))).alias("clock_hour"))
    part = F.least(in_micros(F.col("ended")), in_micros(F.col("clock_hour") + HOUR), in_micros(F.col("start_time") + HOUR)) \
        - F.greatest(in_micros(F.col("began")), in_micros(F.col("clock_hour")), in_micros(F.col("start_time")))
    return metered.join(running, ["warehouse_name", "clock_hour"]).withColumn("micros", part).where("micros > 0").groupBy(
        "warehouse_name", "start_time", "user_name").agg(F.sum("micros").alias("micros"))


def user_credit_share(metering: DataFrame, history: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """``credits`` per month, warehouse and user: each metered hour's credits, split by the time that queries ran.

    A metered hour lasts one hour from its start, and rows that repeat it add up; null credits count as 0.
    Warehouse names are compared in upper case. A query without an end runs until ``as_of``; one without a
    warehouse, or that took no time, has no part. The credits of hours without any query go to a null user, so
    each warehouse's months add up to what was metered.
    """
    hours = metering.groupBy(F.upper("warehouse_name").alias("warehouse_name"), "start_time").agg(
        F.coalesce(F.sum("credits_used"), F.lit(0.0)).alias("metered"))
    queries = history.where("warehouse_name IS NOT NULL").select(
        F.upper("warehouse_name").alias("warehouse_name"), "user_name", F.col("start_time").alias("began"),
        F.coalesce("end_time", ntz(as_of)).alias("ended")).where("began < ended")
    shares = running_time(hours, queries).withColumn(
        "share", F.col("micros") / F.sum("micros").over(Window.partitionBy("warehouse_name", "start_time")))
    return hours.join(shares, ["warehouse_name", "start_time"], "left").groupBy(
        F.trunc("start_time", "month").alias("month"), "warehouse_name", "user_name").agg(
        F.sum(F.col("metered") * F.coalesce("share", F.lit(1.0))).alias("credits"))


def user_credit_share_at(spark: SparkSession, base: str) -> DataFrame:
    return user_credit_share(read_table(spark, base, "warehouse_metering"), read_table(spark, base, "query_history"))


# The same shares by comparing all intervals, for DuckDB over small tables.
USER_CREDIT_SHARE_SQL = """
WITH hours AS (
  SELECT upper(warehouse_name) AS warehouse_name, start_time, sum(coalesce(credits_used, 0)) AS metered
  FROM warehouse_metering GROUP BY ALL
), queries AS (
  SELECT upper(warehouse_name) AS warehouse_name, user_name, start_time AS began,
         coalesce(end_time, TIMESTAMP '2026-01-01 00:00:00') AS ended
  FROM query_history WHERE warehouse_name IS NOT NULL
), parts AS (
  SELECT h.warehouse_name, h.start_time, q.user_name,
         sum(epoch_us(least(ended, start_time + INTERVAL 1 HOUR)) - epoch_us(greatest(began, start_time))) AS micros
  FROM hours h JOIN queries q ON h.warehouse_name = q.warehouse_name
   AND began < start_time + INTERVAL 1 HOUR AND ended > start_time AND began < ended
  GROUP BY ALL
), shares AS (
  SELECT *, micros / sum(micros) OVER (PARTITION BY warehouse_name, start_time) AS share FROM parts
)
SELECT CAST(date_trunc('month', h.start_time) AS DATE) AS month, h.warehouse_name, s.user_name,
       sum(metered * coalesce(share, 1)) AS credits
FROM hours h LEFT JOIN shares s ON h.warehouse_name IS NOT DISTINCT FROM s.warehouse_name AND h.start_time = s.start_time
GROUP BY ALL
"""
