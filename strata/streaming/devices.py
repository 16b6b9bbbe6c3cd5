"""Streaming device processing: metric rows and alerts per micro-batch, each event once.

Each micro-batch of device events is turned into metric rows (no ingestion
window: every event of the stream is processed) and alert rows, written to
batch-keyed folders so a re-run batch replaces its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.plans import devices
from strata.session import new_job_folder
from strata.streaming.common import BATCH_COLUMN, file_stream, run_until_caught_up, table_glob, write_batch

EVENT_SCHEMA = "event_id bigint, event_data string, ingestion_time timestamp_ntz"


class DeviceMetricsStream:
    def __init__(self, spark: SparkSession, root: str, run_id: int = 1):
        self.spark, self.root, self.run_id = spark, root, run_id
        self.metrics = os.path.join(root, "processed_events")
        self.alerts = os.path.join(root, "device_alerts")
        self.checkpoint = os.path.join(root, "_checkpoint")

    def handle(self, events: DataFrame, batch_id: int) -> None:
        write_batch(devices.extract_metrics(events, self.run_id), self.metrics, batch_id)
        written = self.spark.read.parquet(os.path.join(self.metrics, f"{BATCH_COLUMN}={batch_id}"))
        write_batch(devices.device_alerts(written), self.alerts, batch_id)

    def run(self, source: str, max_files: int | None = None, base_path: str | None = None) -> None:
        schema = self.spark.createDataFrame([], EVENT_SCHEMA).schema
        run_until_caught_up(file_stream(self.spark, source, schema, max_files, base_path), self.handle,
                            self.checkpoint)

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.metrics).drop(BATCH_COLUMN)


def device_metrics_stream_at(spark: SparkSession, base: str) -> DataFrame:
    """Run the device stream over the event table until caught up; return the metric rows."""
    job = DeviceMetricsStream(spark, new_job_folder(spark, "device_metrics_stream"))
    job.run(table_glob(base, "device_events"), base_path=base)
    return job.table()
