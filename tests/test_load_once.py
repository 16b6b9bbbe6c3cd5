"""Loads that are stopped, repeated or out of order. Staged files are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from strata.session import new_job_folder
from strata.streaming.aqi import AqiWideStream

FILES = "file_name string, last_modified timestamp_ntz, content string"


def snapshot(name: str, hour: int, station: str = "Quay", value: str = "12") -> tuple:
    record = {"last_update": "05-01-2025 07:00:00", "station": station, "pollutant_id": "CO", "pollutant_avg": value}
    return name, datetime(2025, 1, 5, hour), json.dumps([{"records": [record]}, {"records": []}])  # one good, one bad document


def test_an_older_copy_can_change_which_file_wins_the_hour(spark):
    job = AqiWideStream(spark, new_job_folder(spark, "late-copy"))
    job.handle(spark.createDataFrame([snapshot("a", 10, value="1"), snapshot("b", 9, value="2")], FILES), 0)
    assert [r.co_avg for r in job.wide_table().collect()] == [1]
    job.handle(spark.createDataFrame([snapshot("a", 8, value="1")], FILES), 1)
    assert [r.co_avg for r in job.wide_table().collect()] == [2]
