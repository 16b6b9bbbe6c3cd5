"""Jobs that write tables: load-once, abort, merge, outbox and audit behaviour."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.plans import accounts, devices, usage
from strata.session import RunContext, read_table


def test_alert_outbox_marks_exactly_the_sent(spark, scratch):
    rows = [("W2", datetime(2025, 12, 31, 23), datetime(2026, 1, 1, 0), 3.5),
            ("W2", datetime(2025, 12, 10, 1), datetime(2025, 12, 10, 2), 2.0)]
    metering = spark.createDataFrame(rows, "warehouse_name string, start_time timestamp_ntz, "
                                           "end_time timestamp_ntz, credits_used double")
    store = usage.AlertStore(spark, os.path.join(scratch, "alerts"))
    store.append(usage.usage_spikes(metering), datetime(2026, 1, 1))
    sent = usage.send_spike_alerts(store, os.path.join(scratch, "outbox"))
    assert sent == 1
    assert store.read().filter(~F.col("alert_sent")).count() == 0
    store.append(usage.usage_spikes(metering), datetime(2026, 1, 1, 1))
    assert sorted(r.alert_id for r in store.read().collect()) == [1, 2]
    assert store.read().filter(~F.col("alert_sent")).count() == 1


def test_device_run_audit_trail(spark, sf001, scratch):
    events = read_table(spark, sf001, "device_events")
    run = devices.DeviceRun(spark, os.path.join(scratch, "dev"))
    assert run.run(events, 1, datetime(2026, 1, 1), 2) == "COMPLETED"
    audit = sorted(r.status for r in spark.read.parquet(run.audit_path).collect())
    assert audit == ["COMPLETED", "STARTED"]
    assert run.run(events, 2, datetime(2030, 1, 1), 2) == "FAILED"


def test_masked_copies_per_role(spark, sf001, scratch):
    holders = read_table(spark, sf001, "account_holders")
    paths = accounts.publish_masked_copies(holders, ["USERADMIN", "PUBLIC"], datetime(2026, 1, 1, 10),
                                           os.path.join(scratch, "masked"))
    public = spark.read.parquet(paths["PUBLIC"])
    assert public.filter(F.col("ssn") != "***MASKED***").count() == 0
    assert RunContext().role == "PUBLIC"


def test_cost_alert_and_provider_backfill(spark, sf001, scratch):
    from strata.operators.versions import VersionedTable

    metering = read_table(spark, sf001, "warehouse_metering")
    alerts = usage.daily_cost_alert(metering)
    assert usage.cost_alert_raised(alerts) == (alerts.count() > 0)
    table = VersionedTable(spark, os.path.join(scratch, "holders"))
    table.publish(read_table(spark, sf001, "account_holders"))
    accounts.store_card_provider(table)
    stored = table.read()
    assert "credit_card_provider" in stored.columns
    assert stored.filter(F.col("credit_card_provider").isNull()).count() == 0


def test_match_raw_load_once(spark, sf001, scratch):
    from strata.plans import cricket

    files = read_table(spark, sf001, "match_files")
    job = cricket.MatchRawLoad(spark, os.path.join(scratch, "matches"))
    added = job.run(files)
    assert added == cricket.match_raw(files).count()
    assert job.run(files) == 0
    assert job.skipped().count() == cricket.skipped_matches(files).count()
