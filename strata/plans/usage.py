"""Warehouse usage alerts and telemetry cost analytics.

Time windows are given by an explicit ``as_of`` rather than the clock. Each
window is written as a range on ``start_time`` so that the widest one reaches
the Parquet scan as a pushed filter; the narrower windows are conditional
aggregates inside the same single pass.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import ntz, parse_json_strict
from strata.operators.relational import dense_sequence
from strata.operators.versions import VersionedTable
from strata.session import read_table

AS_OF = datetime(2026, 1, 1, 0, 0, 0)


def _minus_months(ts: datetime, months: int) -> datetime:
    y, m = divmod(ts.year * 12 + ts.month - 1 - months, 12)
    day = min(ts.day, [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30,
                       31, 31, 30, 31, 30, 31][m])
    return ts.replace(year=y, month=m + 1, day=day)


def usage_spikes(metering: DataFrame, as_of: datetime = AS_OF, factor: float = 1.5) -> DataFrame:
    """Warehouses whose last two hours exceed ``factor`` times their mean hourly credits.

    Recent total: rows starting at or after ``as_of - 2h`` that have ended by
    ``as_of``. Baseline: mean over rows starting in ``[as_of - 1 month, as_of - 1h)``.
    """
    recent_from, month_from, baseline_to = as_of - timedelta(hours=2), _minus_months(as_of, 1), \
        as_of - timedelta(hours=1)
    m = metering.filter(F.col("start_time") >= ntz(min(recent_from, month_from)))
    recent = (F.col("start_time") >= ntz(recent_from)) & (F.col("end_time") <= ntz(as_of))
    baseline = (F.col("start_time") >= ntz(month_from)) & (F.col("start_time") < ntz(baseline_to))
    per_wh = m.groupBy("warehouse_name").agg(
        F.sum(F.when(recent, F.col("credits_used"))).alias("last_hour_credits"),
        F.avg(F.when(baseline, F.col("credits_used"))).alias("avg_monthly_credits"))
    spikes = per_wh.filter(F.col("last_hour_credits").isNotNull() & F.col("avg_monthly_credits").isNotNull()
                           & (F.col("last_hour_credits") > F.lit(factor) * F.col("avg_monthly_credits")))
    ratio = F.try_divide(F.col("last_hour_credits"), F.nullif(F.col("avg_monthly_credits"), F.lit(0.0)))
    return spikes.select(
        "warehouse_name", "last_hour_credits", "avg_monthly_credits",
        (F.col("last_hour_credits") - F.col("avg_monthly_credits")).alias("credit_diff"),
        F.round((ratio - F.lit(1.0)) * F.lit(100.0), 2).alias("percent_increase"))


@F.pandas_udf(T.StringType())
def _spike_message(name: pd.Series, last: pd.Series, avg: pd.Series, diff: pd.Series,
                   pct: pd.Series) -> pd.Series:
    """Render alert lines; Python formatting rounds the binary value half to even."""
    out = []
    for w, lv, av, dv, pv in zip(name, last, avg, diff, pct):
        p = "n/a" if pv is None or pd.isna(pv) else f"{pv:.2f}"
        out.append(f"🚨 *Warehouse Spike Detected:* *Warehouse*: {w}, *Last Hour Credits*: {lv:.4f}, "
                   f"*1 Month Avg Hourly Credit,*: {av:.4f}, *Difference*: {dv:.4f}, *Percent Increase*: {p}%")
    return pd.Series(out, dtype="object")


def spike_alert_messages(alerts: DataFrame) -> DataFrame:
    """One notification line per unsent alert (only alert rows reach Python)."""
    unsent = alerts.filter(~F.coalesce(F.col("alert_sent"), F.lit(False))) if "alert_sent" in alerts.columns \
        else alerts
    return unsent.select("warehouse_name", _spike_message(
        "warehouse_name", "last_hour_credits", "avg_monthly_credits", "credit_diff",
        "percent_increase").alias("message"))


class AlertStore:
    """Spike alerts kept as a Parquet table with an id, insert time and sent flag.

    Each change writes a new version, which counts once it is complete, so a stop in between loses no alert.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.table = spark, VersionedTable(spark, root)

    def read(self) -> DataFrame | None:
        return self.table.read()

    def append(self, spikes: DataFrame, inserted_at: datetime) -> None:
        current = self.read()
        start = 1
        if current is not None:
            start = (current.agg(F.max("alert_id")).first()[0] or 0) + 1
        new = dense_sequence(spikes, [F.col("warehouse_name").asc_nulls_last()], name="alert_id", start=start)
        new = new.select("alert_id", *spikes.columns, ntz(inserted_at).alias("inserted_at"),
                         F.lit(False).alias("alert_sent"))
        self.table.publish(new if current is None else current.unionByName(new))

    def mark_sent(self, alert_ids: DataFrame) -> None:
        """Flag the delivered alerts, matched by id (never by value)."""
        current = self.read()
        sent = alert_ids.select(F.col("alert_id").alias("_sent")).distinct()
        updated = (current.join(sent, current["alert_id"] == sent["_sent"], "left")
                   .withColumn("alert_sent", F.col("alert_sent") | F.col("_sent").isNotNull()).drop("_sent"))
        self.table.publish(updated)


def send_spike_alerts(store: AlertStore, outbox: str) -> int:
    """Render unsent alerts into the outbox table, then mark exactly those sent."""
    alerts = store.read()
    pending = alerts.filter(~F.col("alert_sent"))
    messages = pending.select("alert_id", "warehouse_name", _spike_message(
        "warehouse_name", "last_hour_credits", "avg_monthly_credits", "credit_diff",
        "percent_increase").alias("message"))
    messages.write.mode("append").parquet(outbox)
    delivered = store.spark.read.parquet(outbox).select("alert_id")
    store.mark_sent(delivered)
    return store.spark.read.parquet(outbox).count()


def daily_cost_alert(metering: DataFrame, as_of: datetime = AS_OF, rate: float = 4.0,
                     limit: float = 50.0) -> DataFrame:
    """Calendar days in the last 24 hours whose estimated cost exceeds ``limit``."""
    recent = metering.filter(F.col("start_time") >= ntz(as_of - timedelta(days=1)))
    return (recent.groupBy(F.to_date("start_time").alias("day"))
            .agg((F.lit(rate) * F.sum("credits_used")).alias("daily_cost"))
            .filter(F.col("daily_cost") > F.lit(limit)))


def cost_alert_raised(alerts: DataFrame) -> bool:
    """True when the cost check produced at least one day over the limit (reads one row at most)."""
    return not alerts.isEmpty()


def _plain_decimal(value) -> "F.Column":
    text = F.round(value, 2).cast("decimal(38,2)").cast("string")
    return F.regexp_replace(text, r"\.?0+$", "")


def daily_credit_report(metering: DataFrame, day: date = date(2025, 12, 31)) -> DataFrame:
    """Subject and one text line per metering row that starts on ``day``."""
    start = datetime(day.year, day.month, day.day)
    rows = metering.filter((F.col("start_time") >= ntz(start)) & (F.col("start_time") < ntz(start + timedelta(days=1))))
    line = F.when(F.col("credits_used").isNotNull(),
                  F.concat(F.col("warehouse_name"), F.lit(": "), _plain_decimal(F.col("credits_used")),
                           F.lit(" credits")))
    return rows.select(F.lit(f"Daily Credit Usage Report - {day.isoformat()}").alias("subject"), line.alias("line"))


def credit_report_body(report: DataFrame) -> DataFrame:
    """One message per subject: the lines joined with newlines, in a stable order."""
    return report.groupBy("subject").agg(
        F.array_join(F.array_sort(F.collect_list("line")), "\n").alias("body"))


def telemetry_cost(usage: DataFrame) -> DataFrame:
    """Total ingestion in MB (2 places), credits (5 places) and dollars (3 per credit)."""
    totals = usage.agg(F.sum("bytes_ingested").alias("b"), F.sum("credits_used").alias("c"))
    credits = F.round(F.col("c"), 5)
    return totals.select(F.round(F.col("b") / F.lit(1024.0) / F.lit(1024.0), 2).cast("double").alias("total_mb"),
                         credits.cast("double").alias("total_credits"),
                         F.round(credits * F.lit(3.0), 2).cast("double").alias("total_dollars"))


# Log severities from least to most severe.
SEVERITIES = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")


def telemetry_messages(events: DataFrame, min_level: str | None = None) -> DataFrame:
    """Distinct (type, time, executable, severity, message) of the event table.

    Attribute keys contain dots, so the executable is read with a bracketed
    path (one key named ``exec.name``). ``min_level`` keeps only log records at
    or above a severity, the way a log-level setting would.
    """
    attrs = parse_json_strict(F.col("resource_attributes"))
    record = parse_json_strict(F.col("record"))
    if min_level is not None:
        rank = F.array_position(F.array(*[F.lit(s) for s in SEVERITIES]),
                                F.try_variant_get(record, "$.severity_text", "string"))
        events = events.filter(rank >= SEVERITIES.index(min_level.upper()) + 1)
    return events.select(
        "record_type", F.col("timestamp").alias("time"),
        F.try_variant_get(attrs, '$["exec.name"]', "string").alias("executable"),
        F.try_variant_get(record, "$.severity_text", "string").alias("severity"),
        F.to_json(parse_json_strict(F.col("value"))).alias("message")).distinct()


def usage_spikes_at(spark: SparkSession, base: str) -> DataFrame:
    return usage_spikes(read_table(spark, base, "warehouse_metering"))


def spike_alert_messages_at(spark: SparkSession, base: str) -> DataFrame:
    return spike_alert_messages(usage_spikes(read_table(spark, base, "warehouse_metering")))


def daily_cost_alert_at(spark: SparkSession, base: str) -> DataFrame:
    return daily_cost_alert(read_table(spark, base, "warehouse_metering"))


def daily_credit_report_at(spark: SparkSession, base: str) -> DataFrame:
    return daily_credit_report(read_table(spark, base, "warehouse_metering"))


def telemetry_cost_at(spark: SparkSession, base: str) -> DataFrame:
    return telemetry_cost(read_table(spark, base, "event_usage"))


def telemetry_messages_at(spark: SparkSession, base: str) -> DataFrame:
    return telemetry_messages(read_table(spark, base, "telemetry_events"))


USAGE_SPIKES_SQL = """
WITH w AS (
  SELECT warehouse_name,
         sum(CASE WHEN start_time >= TIMESTAMP '2025-12-31 22:00:00' AND end_time <= TIMESTAMP '2026-01-01 00:00:00'
                  THEN credits_used END) AS last_hour_credits,
         avg(CASE WHEN start_time >= TIMESTAMP '2025-12-01 00:00:00' AND start_time < TIMESTAMP '2025-12-31 23:00:00'
                  THEN credits_used END) AS avg_monthly_credits
  FROM warehouse_metering GROUP BY warehouse_name)
SELECT warehouse_name, last_hour_credits, avg_monthly_credits, last_hour_credits - avg_monthly_credits AS credit_diff,
       round((last_hour_credits / nullif(avg_monthly_credits, 0) - 1) * 100, 2) AS percent_increase
FROM w WHERE last_hour_credits > 1.5 * avg_monthly_credits
"""

DAILY_COST_ALERT_SQL = """
SELECT CAST(start_time AS DATE) AS day, 4 * sum(credits_used) AS daily_cost
FROM warehouse_metering WHERE start_time >= TIMESTAMP '2025-12-31 00:00:00'
GROUP BY 1 HAVING 4 * sum(credits_used) > 50
"""

TELEMETRY_COST_SQL = """
SELECT round(sum(bytes_ingested) / 1024.0 / 1024.0, 2) AS total_mb, round(sum(credits_used), 5) AS total_credits,
       round(round(sum(credits_used), 5) * 3, 2) AS total_dollars
FROM event_usage
"""

TELEMETRY_MESSAGES_SQL = """
SELECT DISTINCT record_type, "timestamp" AS time,
       json_extract_string(resource_attributes, '$."exec.name"') AS executable,
       json_extract_string(record, '$.severity_text') AS severity,
       CAST(json(value) AS VARCHAR) AS message
FROM telemetry_events
"""
