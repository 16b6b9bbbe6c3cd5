"""Streaming match ingestion: staged match files into the raw table, each file once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.plans import cricket
from strata.session import new_job_folder
from strata.streaming.common import file_stream, run_until_caught_up, table_glob

FILE_SCHEMA = "file_name string, last_modified timestamp_ntz, content string"


class MatchRawStream(cricket.MatchRawLoad):
    """The load-once match table fed by a stream; every micro-batch is one load, named by its number."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.spark, self.checkpoint = spark, os.path.join(root, "_checkpoint")

    def handle(self, files: DataFrame, batch_id: int) -> None:
        super().run(files, f"batch-{batch_id}")

    def run(self, source: str, max_files: int | None = None, base_path: str | None = None) -> None:
        schema = self.spark.createDataFrame([], FILE_SCHEMA).schema
        run_until_caught_up(file_stream(self.spark, source, schema, max_files, base_path), self.handle,
                            self.checkpoint)


def match_raw_stream_at(spark: SparkSession, base: str) -> DataFrame:
    """Run the match stream over the staged-file table until caught up; return the raw table."""
    job = MatchRawStream(spark, new_job_folder(spark, "match_raw_stream"))
    job.run(table_glob(base, "match_files"), base_path=base)
    return job.table()
