"""Credits charged to users: against DuckDB, against a plain loop, and that nothing is lost."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from strata.plans.credit_share import USER_CREDIT_SHARE_SQL, user_credit_share, user_credit_share_at
from strata.session import read_table
from tests.oracle import duckdb_over

METERING = "warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz, credits_used double"
HISTORY = "warehouse_name string, user_name string, start_time timestamp_ntz, end_time timestamp_ntz"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_shares_equal_a_comparison_of_all_intervals(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = {tuple(r)[:3]: r.credits for r in user_credit_share_at(spark, base).collect()}
    expected = {r[:3]: r[3] for r in duckdb_over(base).execute(USER_CREDIT_SHARE_SQL).fetchall()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - expected[k]) < 1e-6 for k in expected)
    months = defaultdict(float)
    for r in read_table(spark, base, "warehouse_metering").collect():
        months[r.start_time.date().replace(day=1), r.warehouse_name.upper()] += r.credits_used or 0
    for (month, warehouse, _), credits in found.items():
        months[month, warehouse] -= credits
    assert all(abs(left) < 1e-6 for left in months.values())


def test_hours_off_the_clock_and_odd_queries(spark):
    at = lambda minutes: datetime(2025, 12, 31, 21) + timedelta(minutes=minutes)
    metering = [("Wh", at(30), None, 6.0), ("WH", at(30), at(31), 2.0), ("wh", at(150), at(210), None), ("wh", at(210), None, 5.0)]
    queries = [
        ("wH", "long", at(0), None),  # still runs when the report is made, three hours later
        ("WH", "short", at(60), at(80)), ("WH", "short", at(85), at(95)), ("WH", "instant", at(40), at(40)),
        ("WH", "backwards", at(50), at(45)), (None, "nowhere", at(30), at(90)), ("other", "elsewhere", at(30), at(90))]
    found = user_credit_share(spark.createDataFrame(metering, METERING), spark.createDataFrame(queries, HISTORY))
    december, january = datetime(2025, 12, 1).date(), datetime(2026, 1, 1).date()
    assert {tuple(r)[:3]: round(r.credits, 9) for r in found.collect()} == {
        (december, "WH", "long"): round(8 * 60 / 85, 9), (december, "WH", "short"): round(8 * 25 / 85, 9),
        (january, "WH", None): 5.0}


def test_the_plan_joins_on_equal_keys(spark, sf001):
    plan = user_credit_share_at(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
