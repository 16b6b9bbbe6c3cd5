"""Notices about over-limit readings, at most one per device, metric and pause.

Whether an alert sends a notice depends on when the last notice went out, which depends on the one before it. Spark's
functions and windows can't state that, so a table function reads each group's alerts in order of time and keeps
nothing but the open notice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strata.plans.devices import extract_metrics, first_delivery, over_limit
from strata.session import existing_table, new_job_folder, read_table

NOTICE = "device_id string, metric string, notice_time timestamp_ntz, alerts bigint, peak_value double"
KEY = ("device_id", "metric", "notice_time")


class Notices:
    """Table function over one device's alerts of one metric, in order of time; the pause comes in seconds."""

    def __init__(self):
        self.open: tuple[str, str, datetime, int, float] | None = None

    def eval(self, alert: Row, pause: int) -> Iterator[tuple]:
        if self.open and alert["alert_time"] - self.open[2] < timedelta(seconds=pause):
            *key, alerts, peak = self.open
            self.open = *key, alerts + alert["alerts"], max(peak, alert["peak_value"])
            return
        if self.open:
            yield self.open
        self.open = tuple(alert[c] for c in ("device_id", "metric", "alert_time", "alerts", "peak_value"))

    def terminate(self) -> Iterator[tuple]:
        if self.open:
            yield self.open


def alert_notices(events: DataFrame, pause: timedelta = timedelta(hours=24)) -> DataFrame:
    """One row per notice with the number of alerts until before the next one, and their peak.

    An event counts once, by its first delivery. The first alert of a device and metric sends a notice, and so does
    each later one that comes at least ``pause`` after the last notice; alerts held back don't prolong the pause.
    Alerts of one moment are summed up before they reach the table function.
    """
    alerts = over_limit(extract_metrics(first_delivery(events), 1, "ingestion_time")).groupBy(
        "device_id", F.col("metric_name").alias("metric"), F.col("ingestion_time").alias("alert_time")).agg(
        F.count("*").alias("alerts"), F.max("metric_value").alias("peak_value"))
    grouped = alerts.asTable().partitionBy("device_id", "metric").orderBy("alert_time")
    return F.udtf(Notices, returnType=NOTICE)(grouped, F.lit(int(pause.total_seconds())))


def send_notices(notices: DataFrame, outbox: str) -> DataFrame:
    """Append the notices that the outbox table doesn't hold yet, and return the whole table."""
    sent = existing_table(notices.sparkSession, outbox, schema=NOTICE)
    if sent is not None:
        old = sent.select(*[F.col(c).alias(f"_{c}") for c in KEY])
        notices = notices.join(old, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY], "left_anti")
    notices.write.mode("append").parquet(outbox)
    return notices.sparkSession.read.schema(NOTICE).parquet(outbox)


def device_alert_notices_at(spark: SparkSession, base: str) -> DataFrame:
    """Notices about all device events, sent to a new outbox."""
    outbox = os.path.join(new_job_folder(spark, "alert-notices"), "outbox")
    return send_notices(alert_notices(read_table(spark, base, "device_events")), outbox)
