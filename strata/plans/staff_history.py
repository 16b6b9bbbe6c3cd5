"""Every version of each employee with the time it was valid, kept up to date export by export.

What is stored are observations: an employee's values at one time of update. Versions follow from them, so an
export that arrives late can split a version, or join two, and the order of arrival never matters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import with_previous
from strata.operators.versions import Versions
from strata.plans.staff import ORDER_COLS, staff_versions
from strata.session import new_job_folder, read_table
from strata.sources.staged_csv import STAFF

TIME = ("employee_id", "updated_at")
VALUES = tuple(name for name in STAFF.names if name not in TIME)


def observations(rows: DataFrame) -> DataFrame:
    """One row per employee and time of update: of several, the one from the newest file, then the last in it.

    The greatest struct is an ordinary aggregate, so repeats are combined before they are shuffled.
    """
    best = F.max(F.struct(*ORDER_COLS[1:], *VALUES)).alias("best")
    return rows.where("employee_id IS NOT NULL").groupBy(*TIME).agg(best).select(*TIME, "best.*")


def versions(observed: DataFrame) -> DataFrame:
    """``valid_from``, ``valid_to`` and ``is_current`` of every version: a run of equal values in order of time."""
    rows = observed.select("employee_id", "updated_at", F.struct(*VALUES).alias("values"))
    before = with_previous(rows, ["employee_id"], [F.asc_nulls_first("updated_at")], ["values"])
    starts = before.where("previous IS NULL OR NOT previous.values <=> values").select(
        "employee_id", "values", F.col("updated_at").alias("valid_from"))
    after = with_previous(starts, ["employee_id"], [F.desc_nulls_last("valid_from")], ["valid_from"], "next")
    return after.select("employee_id", "values.*", "valid_from", F.col("next.valid_from").alias("valid_to"),
                        F.col("next").isNull().alias("is_current"))


class StaffHistory:
    """The stored history below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.stored = spark, Versions(spark, root)

    def _read(self, name: str) -> DataFrame | None:
        current = self.stored.current()
        return self.spark.read.parquet(os.path.join(current, name)) if current else None

    def read(self) -> DataFrame | None:
        return self._read("history")

    def merge(self, files: DataFrame) -> None:
        """Merge staged exports, late ones included; exports that were merged before change nothing.

        Observations and history are one version, so a stop on the way leaves both as they were.
        """
        rows, known = staff_versions(files), self._read("observations")
        folder = self.stored.new_folder()
        path = os.path.join(folder, "observations")
        observations(rows if known is None else known.unionByName(rows)).write.parquet(path)
        versions(self.spark.read.parquet(path)).write.parquet(os.path.join(folder, "history"))
        self.stored.commit(folder)


def staff_current_history_at(spark: SparkSession, base: str) -> DataFrame:
    """The history after merging all staged exports into a new store."""
    history = StaffHistory(spark, new_job_folder(spark, "staff-history"))
    history.merge(read_table(spark, base, "stage_csv_files"))
    return history.read()
