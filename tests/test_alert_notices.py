"""Alert notices against a plain loop over the events. Small events are made up for the test."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import pytest

from strata.plans import devices
from strata.plans.alert_notices import alert_notices, send_notices
from strata.session import read_table

EVENTS = "event_id long, event_data string, ingestion_time timestamp_ntz"


def plain_notices(alerts: list[tuple]) -> list[tuple]:
    """``alerts``: device, metric, time and value."""
    found: list[list] = []
    for device, metric, time, value in sorted(alerts, key=lambda a: (str(a[0]), a[1], a[2])):
        last = found[-1] if found and found[-1][:2] == [device, metric] else None
        if last and time < last[2] + timedelta(hours=24):
            last[3:] = last[3] + 1, max(last[4], value)
        else:
            found.append([device, metric, time, 1, value])
    return sorted(map(tuple, found), key=str)


def event(k: int, device: str | None, hours: float, value: float, metric: str = "temperature") -> tuple:
    data = {"device_id": device, "timestamp": "2026-01-01", "metrics": [{"name": metric, "value": value}]}
    return k, json.dumps(data), datetime(2026, 1, 1) + timedelta(hours=hours)


def test_pauses_start_at_notices_only(spark, scratch):
    times = [0, 0, 23.99, 24, 47, 48.5, 90, 200]
    rows = [event(k, "a", h, 91 + k) for k, h in enumerate(times)] + [
        event(20, "a", 1, 99, "humidity"), event(21, "a", 2, 90), event(22, None, 3, 95), event(23, None, 4, 96),
        event(0, "a", 500, 200), event(24, "b", 5, 99, "Temperature")]
    notices = alert_notices(spark.createDataFrame(rows, EVENTS))
    start = datetime(2026, 1, 1)
    assert sorted(map(tuple, notices.collect()), key=str) == sorted([
        ("a", "temperature", start, 3, 93.0), ("a", "temperature", start + timedelta(hours=24), 2, 95.0),
        ("a", "temperature", start + timedelta(hours=48.5), 1, 96.0), ("a", "temperature", start + timedelta(hours=90), 1, 97.0),
        ("a", "temperature", start + timedelta(hours=200), 1, 98.0), ("a", "humidity", start + timedelta(hours=1), 1, 99.0),
        (None, "temperature", start + timedelta(hours=3), 2, 96.0)], key=str)
    outbox = scratch + "/outbox"
    assert send_notices(notices, outbox).count() == send_notices(notices, outbox).count() == 7


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_device_events(spark, folder):
    events = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "device_events")
    readings = devices.over_limit(devices.extract_metrics(devices.first_delivery(events), 1, "ingestion_time"))
    alerts = [(r.device_id, r.metric_name, r.ingestion_time, r.metric_value) for r in readings.collect()]
    found = sorted(map(tuple, alert_notices(events).collect()), key=str)
    assert found == plain_notices(alerts)
    assert sum(n[3] for n in found) == len(alerts) > len(found) > 0
