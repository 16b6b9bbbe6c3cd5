"""How busy each warehouse is, hour by hour: to decide how many clusters it needs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import ntz
from strata.plans.credit_share import HOUR, clock_hours, in_micros
from strata.plans.usage import AS_OF
from strata.session import read_table


def warehouse_peak_load(history: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Per warehouse and clock hour: ``queries`` that ran, the most at once, and the seconds with any.

    A query runs up to, but not including, its end, or until ``as_of`` without one. Starts and ends that fall on one
    moment are added up before they are put in order, so a busy hour has one row a moment, not two a query.
    """
    ran = history.where("warehouse_name IS NOT NULL").select(
        F.upper("warehouse_name").alias("warehouse_name"), F.col("start_time").alias("began"),
        F.coalesce("end_time", ntz(as_of)).alias("ended")).where("began < ended")
    parts = ran.withColumn("hour", F.explode(clock_hours(F.col("began"), F.col("ended") - timedelta(microseconds=1))))
    begin = F.greatest(in_micros(F.col("began")), in_micros(F.col("hour")))
    end = F.least(in_micros(F.col("ended")), in_micros(F.col("hour") + HOUR))
    moments = parts.select("warehouse_name", "hour", F.inline(F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change"))))).groupBy(
        "warehouse_name", "hour", "at").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun"))
    in_order = Window.partitionBy("warehouse_name", "hour").orderBy("at")
    running = moments.select("warehouse_name", "hour", "begun", F.sum("change").over(in_order).alias("running"),
                             (F.lead("at").over(in_order) - F.col("at")).alias("micros"))
    return running.groupBy("warehouse_name", "hour").agg(
        F.sum("begun").alias("queries"), F.max("running").alias("peak_queries"),
        (F.coalesce(F.sum(F.when(F.col("running") > 0, F.col("micros"))), F.lit(0)) / 1_000_000).alias("busy_seconds"))


def warehouse_peak_load_at(spark: SparkSession, base: str) -> DataFrame:
    return warehouse_peak_load(read_table(spark, base, "query_history"))


# The same by comparing the queries of each hour with one another, for DuckDB over small tables.
WAREHOUSE_PEAK_LOAD_SQL = """
WITH ran AS (
  SELECT query_id, upper(warehouse_name) AS warehouse_name, start_time AS began,
         coalesce(end_time, TIMESTAMP '2026-01-01 00:00:00') AS ended
  FROM query_history WHERE warehouse_name IS NOT NULL
), cut AS (
  SELECT *, unnest(generate_series(date_trunc('hour', began), ended - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
  FROM ran WHERE began < ended
), parts AS (
  SELECT query_id, warehouse_name, hour, greatest(began, hour) AS began, least(ended, hour + INTERVAL 1 HOUR) AS ended FROM cut
), peaks AS (
  SELECT warehouse_name, hour, max(n) AS peak FROM (
    SELECT a.warehouse_name, a.hour, a.query_id, count(DISTINCT b.query_id) AS n FROM parts a JOIN parts b
    ON a.warehouse_name = b.warehouse_name AND a.hour = b.hour AND b.began <= a.began AND b.ended > a.began GROUP BY ALL)
  GROUP BY ALL
), busy AS (
  SELECT warehouse_name, hour, count(*) AS queries, sum(greatest(0, epoch_us(ended) - greatest(epoch_us(began), coalesce(until, 0)))) / 1e6 AS seconds
  FROM (SELECT *, max(epoch_us(ended)) OVER (PARTITION BY warehouse_name, hour ORDER BY began, ended, query_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM parts)
  GROUP BY ALL
)
SELECT warehouse_name, hour, queries, peak, seconds FROM busy JOIN peaks USING (warehouse_name, hour)
"""
