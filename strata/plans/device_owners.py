"""Who to ask about a device alert: owners from the device registry, with their names from the staff table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.versions import VersionedTable
from strata.plans.devices import device_alerts, device_metrics
from strata.plans.staff import device_registry_load, staff_upsert
from strata.plans.usage import AS_OF
from strata.session import new_job_folder, read_table


def device_owners(files: DataFrame) -> DataFrame:
    """The owner of each device in its newest registry row, which may name none; one row per device."""
    rows = device_registry_load(files).join(files.select("file_name", "last_modified"), "file_name")
    newest = F.max(F.struct("last_modified", "file_name", "file_row_number", "owner_employee_id"))
    return rows.groupBy("device_id").agg(newest.alias("newest")).select("device_id", "newest.owner_employee_id")


def device_alert_owners(alerts: DataFrame, files: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Every alert with its device's owner; null where the registry or the staff table has none."""
    staff = staff_upsert(files).select(F.col("employee_id").alias("owner_employee_id"), F.col("full_name").alias("owner_name"),
                                       F.col("department").alias("owner_department"))
    owners = device_owners(files).join(staff, "owner_employee_id", "left")
    return alerts.join(owners, "device_id", "left").select(
        "device_id", "metric", "value", "owner_employee_id", "owner_name", "owner_department",
        F.lit(as_of.date()).alias("alert_date"))


def device_alert_owners_at(spark: SparkSession, base: str) -> DataFrame:
    """Append the alerts to a new history table and return it."""
    alerts = device_alerts(device_metrics(read_table(spark, base, "device_events")))
    history = VersionedTable(spark, new_job_folder(spark, "alert-history"))
    history.publish(device_alert_owners(alerts, read_table(spark, base, "stage_csv_files")), mode="append")
    return history.read()
