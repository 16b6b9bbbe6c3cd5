"""Peak load of warehouses: against DuckDB, and for queries at the edges of an hour."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from strata.plans.warehouse_load import WAREHOUSE_PEAK_LOAD_SQL, warehouse_peak_load, warehouse_peak_load_at
from tests.oracle import assert_same, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_peaks_equal_a_comparison_of_all_queries(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(warehouse_peak_load_at(spark, base), duckdb_over(base), WAREHOUSE_PEAK_LOAD_SQL)


def test_queries_that_meet_dont_overlap(spark):
    at = lambda minutes: datetime(2025, 12, 31, 21) + timedelta(minutes=minutes)
    queries = [("wh", at(0), at(10)), ("WH", at(10), at(20)), ("Wh", at(15), at(60)), ("wh", at(5), at(5)), ("wh", at(9), at(8)),
               (None, at(0), at(9)), ("wh", at(170), None)]
    found = warehouse_peak_load(spark.createDataFrame(queries, "warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [("WH", at(0), 3, 2, 3600.0), ("WH", at(120), 1, 1, 600.0)]
