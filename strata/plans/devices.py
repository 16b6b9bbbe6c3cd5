"""Device event processing: metric rows, alerts, run audit, summaries and checks.

Events arrive as JSON text. Each payload is parsed once, JVM-side, into a
variant; metrics are exploded in the same stage, so the only shuffles are the
ones a query's grouping needs.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import ntz, parse_json_strict, parse_ymd, starts_json_object
from strata.functions.json_cleaning import clean_json
from strata.functions.masks import JSON_MASK
from strata.operators.partitioning import by_key
from strata.operators.summaries import value_summary
from strata.session import read_table

AS_OF = datetime(2026, 1, 1, 0, 0, 0)
EVENT_COUNTS = '{"events":1}'
# Metric limits that raise an alert: name -> value that must be exceeded.
ALERT_LIMITS = {"temperature": 90.0, "humidity": 80.0}
NUMBER_TEXT = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*\z"
NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def _numeric(value: Column) -> Column:
    """A JSON number, or a string holding a number, as double; anything else NULL."""
    kind = F.schema_of_variant(value)
    is_number = F.lit(False)
    for t in NUMERIC_TYPES:
        is_number = is_number | kind.startswith(t)
    as_text = F.try_variant_get(value, "$", "string")
    return (F.when(is_number, F.try_variant_get(value, "$", "double"))
            .when((kind == "STRING") & as_text.rlike(NUMBER_TEXT), as_text.try_cast("double")))


def extract_metrics(events: DataFrame, run_id: int = 1, *more: str) -> DataFrame:
    """One row per element of a valid payload's non-empty ``metrics`` array; ``more`` names event columns to keep."""
    # A parsed payload whose first character is '{' is a JSON object.
    parsed = (events.filter(starts_json_object(F.col("event_data")))
              .select(parse_json_strict(F.col("event_data")).alias("_v"), *more)
              .filter(F.col("_v").isNotNull()))
    metric = F.explode(F.try_variant_get("_v", "$.metrics", "array<variant>")).alias("_m")
    rows = parsed.select(
        F.try_variant_get("_v", "$.device_id", "string").alias("device_id"),
        F.try_variant_get("_v", "$.timestamp", "string").alias("_ts"), *more, metric)
    value = F.try_variant_get("_m", "$.value", "variant")
    return rows.select(
        F.lit(run_id).cast("int").alias("run_id"), "device_id",
        F.try_variant_get("_m", "$.name", "string").alias("metric_name"),
        _numeric(value).alias("metric_value"),
        F.lit(EVENT_COUNTS).alias("event_counts"),
        parse_ymd(F.substring("_ts", 1, 10)).alias("processing_date"), *more)


def recent_events(events: DataFrame, as_of: datetime = AS_OF, days: int = 2) -> DataFrame:
    return events.filter(F.col("ingestion_time") >= ntz(as_of - timedelta(days=days)))


def device_metrics(events: DataFrame, run_id: int = 1, as_of: datetime = AS_OF, days: int = 2) -> DataFrame:
    return extract_metrics(recent_events(events, as_of, days), run_id)


def over_limit(metrics: DataFrame) -> DataFrame:
    """Readings strictly above their metric's limit (names case-sensitive)."""
    over = F.lit(False)
    for name, limit in ALERT_LIMITS.items():
        over = over | ((F.col("metric_name") == name) & (F.col("metric_value") > F.lit(limit)))
    return metrics.filter(over)


def device_alerts(metrics: DataFrame) -> DataFrame:
    """Alert rows for values over their limit."""
    return over_limit(metrics).select(
        "run_id", F.lit("ALERT").alias("status"), F.lit("High metric value detected.").alias("message"),
        "device_id", F.col("metric_name").alias("metric"), F.col("metric_value").alias("value"))


def run_parameters(source: str, days: int) -> str:
    return json.dumps({"event_source_table": source, "process_days": days}, separators=(",", ":"))


def run_audit(metrics: DataFrame, run_id: int, source: str, days: int, started: Column | None = None) -> DataFrame:
    """One audit row: COMPLETED when at least one metric row resulted, else FAILED."""
    start = started if started is not None else F.localtimestamp()
    return metrics.agg(F.count(F.lit(1)).alias("metric_rows")).select(
        F.lit(run_id).cast("int").alias("run_id"),
        F.when(F.col("metric_rows") > 0, "COMPLETED").otherwise("FAILED").alias("status"),
        F.lit(run_parameters(source, days)).alias("parameters"),
        F.col("metric_rows").cast("bigint"), start.alias("start_time"), F.localtimestamp().alias("end_time"))


class DeviceRun:
    """A processing run that writes metric rows, alerts and an audit trail.

    The audit table receives a STARTED row first and the final status at the
    end (as a second row of the same run); alerts are stored apart from the
    audit record. Every write is an append of a new Parquet part.
    """

    def __init__(self, spark: SparkSession, root: str, source: str = "device_events"):
        self.spark, self.root, self.source = spark, root, source
        self.metrics_path = os.path.join(root, "processed_events")
        self.alerts_path = os.path.join(root, "device_alerts")
        self.audit_path = os.path.join(root, "run_audit")

    def run(self, events: DataFrame, run_id: int, as_of: datetime, days: int) -> str:
        started = datetime.now()
        audit_row = [(run_id, "STARTED", run_parameters(self.source, days), None, started, None, None)]
        schema = ("run_id int, status string, parameters string, metric_rows bigint, start_time timestamp_ntz, "
                  "end_time timestamp_ntz, message string")
        self.spark.createDataFrame(audit_row, schema).write.mode("append").parquet(self.audit_path)
        try:
            metrics = device_metrics(events, run_id, as_of, days)
            metrics.write.mode("append").parquet(self.metrics_path)
            written = self.spark.read.parquet(self.metrics_path).filter(F.col("run_id") == run_id)
            device_alerts(written).write.mode("append").parquet(self.alerts_path)
            final = run_audit(written, run_id, self.source, days, ntz(started)).withColumn(
                "message", F.lit(None).cast("string"))
            final.write.mode("append").parquet(self.audit_path)
            return final.first()["status"]
        except Exception as exc:
            failed = [(run_id, "FAILED", run_parameters(self.source, days), 0, started, datetime.now(), str(exc))]
            self.spark.createDataFrame(failed, schema).write.mode("append").parquet(self.audit_path)
            raise


def first_delivery(events: DataFrame) -> DataFrame:
    """One row per event id: the earliest ingestion, ties to the smallest payload text.

    A ``min`` over a struct is a plain aggregate, so a heavily redelivered id
    is combined map-side instead of being sorted in one task.
    """
    best = F.min(F.struct(F.col("ingestion_time"), F.col("event_data").isNull().alias("_null"),
                          F.col("event_data")))
    firsts = events.groupBy("event_id").agg(best.alias("_b")).select(
        "event_id", F.col("_b.event_data").alias("event_data"), F.col("_b.ingestion_time").alias("ingestion_time"))
    # One row per id now; spread those rows so the JSON parsing that follows uses every core.
    return by_key(firsts, "event_id", "ingestion_time")


def metric_summary(events: DataFrame) -> DataFrame:
    """Per device and metric: n, mean, sample deviation, min, quartiles and max.

    Quartiles are exact (linear interpolation at position p*(n-1)).
    """
    values = extract_metrics(first_delivery(events)).filter(F.col("metric_value").isNotNull())
    return value_summary(values, ["device_id", "metric_name"], "metric_value")


def mask_payload_member(events: DataFrame, member: str = "device_id", mask: str = JSON_MASK) -> DataFrame:
    """Set a top-level member of each JSON payload to ``mask`` (adding it when absent)."""
    as_map = F.try_variant_get(parse_json_strict(F.col("event_data")), "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, _v: k != F.lit(member))
    masked = F.map_concat(kept, F.create_map(F.lit(member), F.parse_json(F.lit(json.dumps(mask)))))
    return events.select("event_id", F.to_json(masked).alias("event_data"), "ingestion_time")


def clean_payloads(events: DataFrame) -> DataFrame:
    """Events whose payload is cleaned at every depth: trimmed text, null tokens and null members removed.

    A payload that isn't one valid JSON object, or repeats a member name anywhere, becomes NULL; every event stays.
    """
    return events.select("event_id", clean_json(F.col("event_data"), only_objects=True).alias("event_data"),
                         "ingestion_time")


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with first and last arrival and payload variety."""
    return (events.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min("ingestion_time").alias("first_ingestion_time"),
                 F.max("ingestion_time").alias("last_ingestion_time"),
                 F.countDistinct("event_data").alias("distinct_payloads"))
            .filter(F.col("occurrences") > 1))


def device_metrics_at(spark: SparkSession, base: str) -> DataFrame:
    return device_metrics(read_table(spark, base, "device_events"))


def device_alerts_at(spark: SparkSession, base: str) -> DataFrame:
    return device_alerts(device_metrics(read_table(spark, base, "device_events")))


def device_run_audit_at(spark: SparkSession, base: str) -> DataFrame:
    return run_audit(device_metrics(read_table(spark, base, "device_events")), 1, "device_events", 2)


def device_metric_summary_at(spark: SparkSession, base: str) -> DataFrame:
    return metric_summary(read_table(spark, base, "device_events"))


def device_payload_masked_at(spark: SparkSession, base: str) -> DataFrame:
    return mask_payload_member(read_table(spark, base, "device_events"))


def device_payload_clean_at(spark: SparkSession, base: str) -> DataFrame:
    return clean_payloads(read_table(spark, base, "device_events"))


def duplicate_event_ids_at(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_event_ids(read_table(spark, base, "device_events"))


DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, count(*) AS occurrences, min(ingestion_time) AS first_ingestion_time,
       max(ingestion_time) AS last_ingestion_time, count(DISTINCT event_data) AS distinct_payloads
FROM device_events GROUP BY event_id HAVING count(*) > 1
"""
