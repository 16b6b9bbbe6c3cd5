"""Loading staged files once each, safe to stop at any moment.

A load writes its rows, its rejects and the files it saw to folders of its own and counts once a log names it. What a
stopped load left behind is never read. The files seen are split by a hash of name and content, so a new load reads
only the parts of that index that its own files can be in.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import existing_table

BUCKETS = 256
LOG = "load string, folder string, last_id long"
SEEN = "file_name string, file_md5 string, last_modified timestamp_ntz, folder string, bucket int"


@dataclass(frozen=True)
class FileColumns:
    """Names that a raw table gives to a file's name, content hash and time."""

    name: str
    md5: str
    time: str


class LoadOnce:
    """The raw table, rejects and file index below ``root``."""

    def __init__(self, spark: SparkSession, root: str, columns: FileColumns):
        self.spark, self.columns = spark, columns
        self.raw, self.rejected, self.seen, self.log = (os.path.join(root, p) for p in ("raw", "rejected", "files", "_loads"))

    def _loads(self) -> DataFrame:
        log = existing_table(self.spark, self.log, schema=LOG)
        return self.spark.createDataFrame([], LOG) if log is None else log

    def _complete(self, path: str, schema: str | None = None) -> DataFrame | None:
        """Rows at ``path`` of loads that the log names, or None before the first load."""
        folders = self._loads().select("folder")
        if folders.isEmpty():
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(path).join(F.broadcast(folders), "folder", "left_semi")

    def times(self, buckets: list[int] | None = None) -> DataFrame:
        """The earliest time of every file seen, or of those in some buckets."""
        seen = self._complete(self.seen, SEEN)
        seen = self.spark.createDataFrame([], SEEN) if seen is None else seen
        if buckets is not None:
            seen = seen.where(F.col("bucket").isin(buckets))
        return seen.groupBy("file_name", "file_md5").agg(F.min("last_modified").alias("earliest"))

    def run(self, files: DataFrame, accepted: Callable[[DataFrame, int], DataFrame],
            rejected: Callable[[DataFrame], DataFrame], load: str | None = None) -> int:
        """Load what is new in ``files`` and return the number of rows added.

        ``accepted`` makes raw rows from new files and a first id, ``rejected`` the rejects. A ``load`` of a given
        name is done once; repeating it adds nothing. Of a file seen before only an earlier time is noted.
        """
        load = load or uuid.uuid4().hex
        loads = self._loads()
        if not loads.where(F.col("load") == load).isEmpty():
            return 0
        keyed = files.withColumn("file_md5", F.md5("content")).withColumn(
            "bucket", F.pmod(F.xxhash64("file_name", "file_md5"), F.lit(BUCKETS)).cast("int"))
        buckets = [row["bucket"] for row in keyed.select("bucket").distinct().collect()]  # at most BUCKETS numbers
        known = keyed.join(self.times(buckets), ["file_name", "file_md5"], "left")
        new = known.where("earliest IS NULL").select(*files.columns)
        first_id = (loads.agg(F.max("last_id")).first()[0] or 0) + 1
        part = f"folder=load-{uuid.uuid4().hex}"
        accepted(new, first_id).write.parquet(os.path.join(self.raw, part))
        rejected(new).write.parquet(os.path.join(self.rejected, part))
        known.where("earliest IS NULL OR last_modified < earliest").select(
            "file_name", "file_md5", "last_modified", "bucket").repartition("bucket").write.partitionBy(
            "bucket").parquet(os.path.join(self.seen, part))
        rows = self.spark.read.parquet(os.path.join(self.raw, part))
        added, last = rows.agg(F.count("*"), F.max("id") if "id" in rows.columns else F.lit(0).cast("long")).first()
        self.spark.createDataFrame([(load, part.partition("=")[2], last or first_id - 1)], LOG).coalesce(1).write.mode("append").parquet(self.log)
        return added

    def table(self) -> DataFrame | None:
        """All raw rows; a file's time is the earliest at which it was seen, in whatever order copies arrived."""
        rows, c = self._complete(self.raw), self.columns
        if rows is None:
            return None
        names = [name for name in rows.columns if name != "folder"]
        times = self.times().select(F.col("file_name").alias(c.name), F.col("file_md5").alias(c.md5), "earliest")
        return rows.join(times, [c.name, c.md5], "left").withColumn(c.time, F.coalesce("earliest", c.time)).select(*names)

    def rejects(self) -> DataFrame | None:
        rows = self._complete(self.rejected)
        return rows if rows is None else rows.drop("folder")
