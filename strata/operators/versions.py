"""Stored results that are replaced as a whole and never lost on the way."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import existing_table

LOG = "number long, folder string"


class Versions:
    """Which folder below ``root`` holds the current version of a result.

    A version is written to a folder of its own and counts once ``commit`` has added it to a log. The log only
    grows, by one line a version, so a stop at any moment leaves the version before it in place, and readers of an
    older version keep their files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.log = os.path.join(root, "_versions")

    def _last(self) -> tuple[int, str | None]:
        log = existing_table(self.spark, self.log, schema=LOG)
        last = log.orderBy(F.desc("number"), "folder").first() if log is not None else None
        return (last["number"], last["folder"]) if last else (0, None)

    def current(self) -> str | None:
        folder = self._last()[1]
        return os.path.join(self.root, folder) if folder else None

    def new_folder(self) -> str:
        return os.path.join(self.root, f"v-{uuid.uuid4().hex[:12]}")

    def commit(self, folder: str) -> None:
        row = [(self._last()[0] + 1, os.path.basename(folder))]
        self.spark.createDataFrame(row, LOG).coalesce(1).write.mode("append").parquet(self.log)


class VersionedTable:
    """A Parquet table whose every change is a new version, so a plan never overwrites files that it reads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.versions = spark, Versions(spark, root)

    def current_path(self) -> str | None:
        return self.versions.current()

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return self.spark.read.parquet(path) if path else None

    def publish(self, df: DataFrame, mode: str = "replace") -> str:
        """``replace`` the rows, ``append`` to them, or ``ignore`` when a version exists."""
        current = self.read()
        if mode == "ignore" and current is not None:
            return self.current_path()
        rows = df if mode == "replace" or current is None else current.unionByName(df)
        folder = self.versions.new_folder()
        rows.write.parquet(folder)
        self.versions.commit(folder)
        return folder
