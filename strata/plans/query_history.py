"""Query-history, run-log and copy-history analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import read_table

RAW_AQI_TABLE = ("AQI_DEV_DB", "STAGING", "RAW_AQI_DATA")


def query_stats(history: DataFrame) -> DataFrame:
    """Per database (NULL is its own group): query count, mean elapsed time and rows written."""
    return history.groupBy("database_name").agg(
        F.count(F.lit(1)).alias("queries"),
        F.avg("total_elapsed_time").alias("avg_elapsed_ms"),
        F.avg("rows_written_to_result").alias("avg_rows_written"))


def failed_queries(history: DataFrame, k: int = 10) -> DataFrame:
    """The k failed queries with the greatest query id (a top-k report)."""
    return (history.filter(F.col("execution_status") == "FAIL")
            .orderBy(F.col("query_id").desc()).limit(k))


def query_lineage(run_log: DataFrame, history: DataFrame) -> DataFrame:
    """Attach elapsed seconds and compute details to each run's parent and current query.

    The OR condition (query equals parent or current) becomes an equi-join on
    the distinct ids of each run, so it plans as a hash or sort-merge join
    instead of a nested loop; a run whose two ids are equal joins once.
    """
    runs = run_log.select(
        "event_log_id", "customer_code", "category", "parent_query_id", "current_query_id",
        F.explode(F.array_distinct(F.array("current_query_id", "parent_query_id"))).alias("_qid"))
    runs = runs.filter(F.col("_qid").isNotNull())
    q = history.select("query_id", "total_elapsed_time", "warehouse_name", "warehouse_size",
                       "warehouse_type", "cluster_number")
    joined = runs.join(q, runs["_qid"] == q["query_id"])
    return joined.select(
        "event_log_id", "customer_code", "category", "query_id",
        F.when(F.col("query_id") == F.col("parent_query_id"), F.col("query_id")).alias("parent_query_id"),
        F.when(F.col("query_id") == F.col("current_query_id"), F.col("query_id")).alias("current_query_id"),
        (F.col("total_elapsed_time") / F.lit(1000.0)).alias("elapsed_seconds"),
        "warehouse_name", "warehouse_size", "warehouse_type", "cluster_number")


def orphan_run_queries(run_log: DataFrame, history: DataFrame) -> DataFrame:
    """Run-log rows whose parent query id is missing from the history."""
    return (run_log.join(history.select("query_id"), run_log["parent_query_id"] == F.col("query_id"), "left_anti")
            .select("event_log_id", "parent_query_id", "customer_code"))


def load_history_lookup(history: DataFrame, table: str = "RAW_AQI_DATA", n: int = 10) -> DataFrame:
    """The n most recent copy-history entries of a table, newest first, with their rank."""
    order = [F.col("last_load_time").desc(), F.col("file_name").asc(), F.col("status").asc(),
             F.col("row_count").desc()]
    top = history.filter(F.upper("table_name") == table.upper()).orderBy(*order).limit(n)
    # At most n rows remain, so a global window over them is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *history.columns)


def unloaded_files(files: DataFrame, history: DataFrame, target=RAW_AQI_TABLE) -> DataFrame:
    """Distinct staged file names with no successful load into ``target``."""
    catalog, schema, table = target
    loaded = history.filter((F.col("table_catalog_name") == catalog) & (F.col("table_schema_name") == schema)
                            & (F.col("table_name") == table) & (F.col("status") == "Loaded"))
    names = files.select("file_name").distinct()
    return names.join(loaded.select(F.col("file_name").alias("_loaded")),
                      F.col("file_name") == F.col("_loaded"), "left_anti")


def query_stats_at(spark: SparkSession, base: str) -> DataFrame:
    return query_stats(read_table(spark, base, "query_history"))


def failed_queries_at(spark: SparkSession, base: str) -> DataFrame:
    return failed_queries(read_table(spark, base, "query_history"))


def query_lineage_at(spark: SparkSession, base: str) -> DataFrame:
    return query_lineage(read_table(spark, base, "run_log"), read_table(spark, base, "query_history"))


def orphan_run_queries_at(spark: SparkSession, base: str) -> DataFrame:
    return orphan_run_queries(read_table(spark, base, "run_log"), read_table(spark, base, "query_history"))


def load_history_lookup_at(spark: SparkSession, base: str) -> DataFrame:
    return load_history_lookup(read_table(spark, base, "load_history"))


def unloaded_files_at(spark: SparkSession, base: str) -> DataFrame:
    return unloaded_files(read_table(spark, base, "aqi_files"), read_table(spark, base, "load_history"))


QUERY_STATS_SQL = """
SELECT database_name, count(*) AS queries, avg(total_elapsed_time) AS avg_elapsed_ms,
       avg(rows_written_to_result) AS avg_rows_written
FROM query_history GROUP BY database_name
"""

FAILED_QUERIES_SQL = """
SELECT * FROM query_history WHERE execution_status = 'FAIL' ORDER BY query_id DESC LIMIT 10
"""

QUERY_LINEAGE_SQL = """
SELECT r.event_log_id, r.customer_code, r.category, q.query_id,
       CASE WHEN q.query_id = r.parent_query_id THEN q.query_id END AS parent_query_id,
       CASE WHEN q.query_id = r.current_query_id THEN q.query_id END AS current_query_id,
       q.total_elapsed_time / 1000.0 AS elapsed_seconds,
       q.warehouse_name, q.warehouse_size, q.warehouse_type, q.cluster_number
FROM run_log r JOIN query_history q
  ON q.query_id = r.current_query_id OR q.query_id = r.parent_query_id
"""

ORPHAN_RUN_QUERIES_SQL = """
SELECT event_log_id, parent_query_id, customer_code FROM run_log r
WHERE NOT EXISTS (SELECT 1 FROM query_history q WHERE q.query_id = r.parent_query_id)
"""

LOAD_HISTORY_LOOKUP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY last_load_time DESC, file_name ASC, status ASC, row_count DESC) AS INTEGER)
         AS rank, *
FROM load_history WHERE upper(table_name) = 'RAW_AQI_DATA'
ORDER BY rank LIMIT 10
"""

UNLOADED_FILES_SQL = """
SELECT DISTINCT file_name FROM aqi_files f
WHERE NOT EXISTS (SELECT 1 FROM load_history h WHERE h.file_name = f.file_name
                  AND h.table_catalog_name = 'AQI_DEV_DB' AND h.table_schema_name = 'STAGING'
                  AND h.table_name = 'RAW_AQI_DATA' AND h.status = 'Loaded')
"""
