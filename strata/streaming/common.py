"""Shared pieces of the streaming jobs: file sources, batch folders and runs.

Every streaming job here is a ``foreachBatch`` sink keyed by the micro-batch
id. Raw tables take a batch as one load of that name. Other tables write
``<table>/batch_id=<n>`` in overwrite mode, so when a restart re-runs the last
unfinished batch it replaces that batch's output instead of adding to it.
Together with the checkpoint this gives each input row exactly one effect
across stops and restarts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"


def table_glob(base: str, name: str) -> str:
    """A pattern that matches exactly ``<base>/<name>.parquet``.

    A streaming file source needs a folder or a pattern, not a single file.
    """
    return os.path.join(base, f"{name}.parque[t]")


def file_stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None,
                base_path: str | None = None) -> DataFrame:
    """Stream Parquet files from a folder or pattern, oldest files first."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def batch_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"{BATCH_COLUMN}={batch_id}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source allows, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
