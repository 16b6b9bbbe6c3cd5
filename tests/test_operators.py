"""Table-change operators, SQL functions and the re-expressed procedures, on rows built here.

Every row in this file is made up for the tests.
"""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.sql_functions import register_sql_functions, square_elements, summary_by_partition
from strata.operators import changes
from strata.operators.versions import Versions, VersionedTable
from strata.plans import procedures


def test_update_delete_defaults(spark):
    prices = {k: 17 * k % 40 for k in range(12)}
    df = spark.createDataFrame([(k, Decimal(v)) for k, v in prices.items()], "k int, price decimal(38,0)")
    up = changes.update_where(df, F.col("price") >= 25, {"price": F.col("price") - 25})
    assert {r.k: int(r.price) for r in up.collect()} == {k: v - 25 if v >= 25 else v for k, v in prices.items()}
    counts = changes.change_counts(up).first()
    assert (counts.rows_changed, counts.found, counts.not_found) == (sum(v >= 25 for v in prices.values()), True, False)
    assert changes.delete_where(df, F.col("k") % 5 == 0).count() == 9
    assert changes.delete_where(df, F.lit(None).cast("boolean")).count() == 12
    filled = changes.with_defaults(df, {"source": F.lit("csv"), "k": F.lit(0)})
    assert {(r.k, r.source) for r in filled.collect()} == {(k, "csv") for k in prices}
    updates = spark.createDataFrame([(7, None), (99, Decimal(1))], "k int, price decimal(38,0)")
    changed = changes.update_by_key(df, updates, ["k"], ["price"])
    assert {r.k: r.price for r in changed.collect()} == prices | {7: None}


def test_conform_list_and_ids(spark):
    src = spark.createDataFrame([("abcdef", "12"), ("ab", "x")], "NAME string, Amount string")
    conformed = changes.conform_columns(src, [("name", "varchar(3)"), ("amount", "int")], truncate=True)
    assert [tuple(r) for r in conformed.collect()] == [("abc", 12, True), ("ab", None, False)]
    files = spark.createDataFrame([("a/1.csv", datetime(2024, 1, 1), "xx"), ("a/2.csv", datetime(2024, 1, 1), "yyy"),
                                   ("b/3.csv", datetime(2024, 1, 1), "z"), ("c/4.csv", datetime(2024, 1, 1), "éé")],
                                  "file_name string, last_modified timestamp_ntz, content string")
    assert [r.file_name for r in changes.list_stage(files, "a/", r".*[.]csv", size_limit=4).collect()] == ["a/1.csv"]
    assert changes.list_stage(files, "c/", size_limit=3).count() == 0  # two characters, but four bytes
    ids = changes.assign_ids(spark.range(5).withColumnRenamed("id", "v"), [F.col("v")], start=1, step=2)
    assert sorted(r.id for r in ids.collect()) == [1, 3, 5, 7, 9]


def test_versioned_table_and_scan(spark, scratch):
    table = VersionedTable(spark, scratch + "/seq")
    table.publish(spark.createDataFrame([(1, "a")], "id int, text_field string"))
    table.publish(spark.createDataFrame([(2, "b")], "id int, text_field string"), mode="append")
    table.publish(spark.createDataFrame([(9, "z")], "id int, text_field string"), mode="ignore")
    assert sorted(r.id for r in table.read().collect()) == [1, 2]
    table.read().createOrReplaceTempView("seq_view")
    assert changes.scan_table(spark, "seq_view", {"v": 2}, "id = :v").count() == 1


def test_a_stop_before_the_commit_keeps_the_current_version(spark, scratch):
    table = VersionedTable(spark, scratch + "/stopped")
    assert table.read() is None
    os.makedirs(os.path.join(scratch.replace("file:", ""), "stopped", "_versions", "_temporary"))
    assert table.read() is None  # the first commit was stopped while it was written
    table.publish(spark.range(3))
    half = Versions(spark, scratch + "/stopped").new_folder()
    spark.range(9).write.parquet(half)
    assert table.read().count() == 3
    table.publish(spark.range(5))
    assert table.read().count() == 5


def test_sql_functions_and_arrays(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT square(3) s, cube(2) c, add_numbers(1, 2) a, guarded_divide(7, 2) g, "
                    "guarded_divide(1, 0) z").first()
    assert (row.s, row.c, row.a, row.g, row.z) == (9.0, 8.0, 3.0, Decimal(4), None)
    arr = spark.createDataFrame([([1, 2, 3],)], "v array<int>").select(square_elements(F.col("v"))).first()[0]
    assert arr == [1, 4, 9]


def test_summary_by_partition_matches_native(spark):
    rows = [(g, float(i), float(i * i)) for g in ("a", "b", "c") for i in range(5)]
    df = spark.createDataFrame(rows, "id string, col1 double, col2 double")
    got = {(r.group_key, r.column_name): r for r in summary_by_partition(df, "id", ["col1", "col2"]).collect()}
    assert len(got) == 6 and all(r.n == 5 for r in got.values())
    native = df.groupBy("id").agg(F.percentile("col1", 0.25).alias("q1"), F.stddev_samp("col1").alias("sd"))
    for r in native.collect():
        assert abs(got[(r.id, "col1")].q1 - r.q1) < 1e-12 and abs(got[(r.id, "col1")].stddev - r.sd) < 1e-12


def test_summary_by_partition_never_loads_a_group_into_python(spark):
    df = spark.createDataFrame([(None, 1.0, None), ("a", 2.0, float("nan")), ("a", None, 4.0)], "id string, x double, y double")
    summary = summary_by_partition(df, "id", ["x", "y"])
    assert "Pandas" not in summary._jdf.queryExecution().toString()
    assert {tuple(r) for r in summary.collect()} == {
        (None, "x", 1, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0), ("a", "x", 1, 2.0, None, 2.0, 2.0, 2.0, 2.0, 2.0),
        ("a", "y", 1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0)}


def test_settings_outside_their_limits_have_one_owner(spark):
    rows = [(k, ("s1", "s2", "other")[k % 3], 211 * k % 997 if k % 3 else k % 11) for k in range(40)]
    owned = [(50 + k % 4, str(k)) for k in range(0, 40, 2)] + [(49, "6"), (77, "6"), (60, None)]  # 6 has three owners
    found = procedures.settings_violations(
        spark.createDataFrame(rows, "vm_id int, vm_setting string, value int"),
        spark.createDataFrame(owned, "emp_id int, vm_id string"), date(2025, 1, 1))
    least = {vm: min(emp for emp, other in owned if other == vm) for _, vm in owned if vm}
    assert sorted((r.vm_id, r.vm_setting, r.value, r.owner) for r in found.collect()) == [
        (k, name, value, least.get(str(k))) for k, name, value in rows
        if name == "s1" and value < 5 or name == "s2" and value > 500]


def test_telemetry_min_level(spark):
    from strata.plans import usage

    rows = [("LOG", None, "{}", '{"severity_text":"%s"}' % s, '"m"') for s in ("DEBUG", "WARN", "FATAL")]
    events = spark.createDataFrame(rows, "record_type string, timestamp timestamp_ntz, resource_attributes string, "
                                         "record string, value string")
    assert sorted(r.severity for r in usage.telemetry_messages(events, "warn").collect()) == ["FATAL", "WARN"]
