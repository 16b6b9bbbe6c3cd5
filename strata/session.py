"""Session helpers: building a session, reading tables and locating shared storage.

Every job in this package is a function of DataFrames. The helpers here are the
only places that touch session configuration or file locations.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_DRIVER_MEMORY = "12g"

# Settings every job relies on: AQE for runtime re-planning and skew handling,
# UTC so that timestamp parsing never depends on the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints written to cut lineage are removed by Spark once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "strata",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # In local mode every task and every broadcast lives in the driver's heap; the 1 GiB
        # default is too small for several concurrent broadcast joins.
        conf["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table stored as ``<base>/<name>.parquet``, with the files it has now."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def existing_table(spark: SparkSession, path: str, kind: str = "parquet", schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is no such path; any other failure to read it is raised.

    With a ``schema``, a folder whose first write was stopped counts as a table without rows.
    """
    reader = spark.read.format(kind)
    try:
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Jobs that cut lineage or keep state write below this folder, never to a
    machine-local path. It is read from the session and must be set.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage")
    return value


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own below the shared folder, for one job run's tables and checkpoint."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's shared folder, or ``fallback`` when none is configured."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        value = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


@dataclass(frozen=True)
class RunContext:
    """What a job would otherwise read from the clock or the session.

    Transforms take their time, role and user from here so that results are
    reproducible and testable.
    """

    as_of: datetime = datetime(2026, 1, 1, 0, 0, 0)
    role: str = "PUBLIC"
    user: str = "ETL_USER"
    session_id: str = "0"
    extra: dict = field(default_factory=dict)
