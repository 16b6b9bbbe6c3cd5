"""Read staged files from storage into (file_name, last_modified, content) rows.

The staged-file jobs (``staged_json``, ``staged_csv``) work on rows of that
shape. This reader produces them from a folder: one row per file, read whole
as text (compressed files are decompressed by their extension), with the
file's path relative to the stage root and its modification time from the
file source's metadata column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_stage(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Every file below ``root`` (optionally only names fully matching ``pattern``)."""
    root_uri = root.rstrip("/")
    df = (spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(root_uri)
          .select(F.col("_metadata.file_path").alias("_path"),
                  F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("last_modified"),
                  F.col("value").alias("content")))
    relative = F.regexp_replace(F.col("_path"), r"^.*?" + _escape(root_uri.split("://")[-1]) + "/", "")
    out = df.select(relative.alias("file_name"), "last_modified", "content")
    if pattern:
        out = out.filter(F.col("file_name").rlike(f"^(?:{pattern})$"))
    return out


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
