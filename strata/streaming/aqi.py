"""Streaming air-quality chain: raw documents, then clean and wide tables kept fresh.

Raw: each micro-batch of staged files is split into documents; files already
in the raw table (same name and MD5) are skipped, so every file lands once.

Wide: after the raw step, the hours the batch touched are re-derived from all
stored documents of those hours -- the newest file wins the hour -- and the
clean and wide tables are rewritten for the affected days only (dynamic
partition overwrite). A late or corrected file therefore replaces its whole
hour, and the result does not depend on batch boundaries. The winner choice
reads narrow columns, not the raw JSON; only winning documents are flattened.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import air_quality as aq
from strata.session import new_job_folder
from strata.streaming.common import file_stream, run_until_caught_up, table_glob

FILE_SCHEMA = "file_name string, last_modified timestamp_ntz, content string"
DAY = "day"


class AqiRawStream(aq.RawAqiLoad):
    """The load-once air-quality table fed by a stream; every micro-batch is one load, named by its number."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.spark, self.checkpoint = spark, os.path.join(root, "_checkpoint")

    def handle(self, files: DataFrame, batch_id: int) -> None:
        super().run(files, datetime.now(), load=f"batch-{batch_id}")

    def run(self, source: str, max_files: int | None = None, base_path: str | None = None) -> None:
        stream = file_stream(self.spark, source, _file_schema(self.spark), max_files, base_path)
        run_until_caught_up(stream, self.handle, self.checkpoint)


def _file_schema(spark: SparkSession):
    return spark.createDataFrame([], FILE_SCHEMA).schema


class AqiWideStream(AqiRawStream):
    """Keep raw, clean and wide tables fresh in one chain per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.clean = os.path.join(root, "clean")
        self.wide = os.path.join(root, "wide")

    def handle(self, files: DataFrame, batch_id: int) -> None:
        super().handle(files, batch_id)
        raw = self.table().withColumn(DAY, F.to_date("index_record_ts"))
        # Days of this batch's files, also of those seen before: an earlier copy can change which file wins an hour.
        arrived = files.select(F.col("file_name").alias("_stg_file_name"), F.md5("content").alias("_stg_file_md5")).distinct()
        days = raw.join(arrived, ["_stg_file_name", "_stg_file_md5"], "left_semi").select(DAY).distinct()
        first, last = days.agg(F.min(DAY), F.max(DAY)).first()
        if first is None:
            return
        touched = raw.where(F.col("index_record_ts").between(F.lit(first), F.date_add(F.lit(last), 1))).join(
            days, DAY, "left_semi").drop(DAY)
        key = ["_stg_file_name", "_stg_file_md5", "_stg_file_row_number"]
        winners = aq.newest_per_hour(touched.select("index_record_ts", "_stg_file_load_ts", *key))
        docs = touched.join(winners.select(*key), key, "left_semi")
        clean = aq.clean_records(aq.flatten_records(docs)).withColumn(DAY, F.to_date("index_record_ts"))
        (clean.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY)
         .parquet(self.clean))
        stored = self.spark.read.parquet(self.clean).join(days, DAY, "left_semi")
        wide = aq.wide_readings(stored.drop(DAY)).withColumn(DAY, F.to_date("index_record_ts"))
        wide.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(self.wide)

    def wide_table(self) -> DataFrame:
        return self.spark.read.parquet(self.wide).drop(DAY)


def aqi_raw_stream_at(spark: SparkSession, base: str) -> DataFrame:
    """Run the raw stream over the staged-file table until caught up; return the raw table."""
    job = AqiRawStream(spark, new_job_folder(spark, "aqi_raw_stream"))
    job.run(table_glob(base, "aqi_files"), base_path=base)
    return job.table()


def aqi_wide_stream_at(spark: SparkSession, base: str) -> DataFrame:
    """Run the raw-to-wide chain over the staged-file table until caught up; return the wide table."""
    job = AqiWideStream(spark, new_job_folder(spark, "aqi_wide_stream"))
    job.run(table_glob(base, "aqi_files"), base_path=base)
    return job.wide_table()
