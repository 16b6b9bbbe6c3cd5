"""JSON cleaning against a plain recursive version. All payloads but the event table's are made up for the test."""

from __future__ import annotations

import json
import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.json_cleaning import clean_json
from strata.plans.devices import clean_payloads
from strata.session import read_table


def unique_members(pairs):
    if len({name for name, _ in pairs}) < len(pairs):
        raise ValueError
    return dict(pairs)


def no_constant(text):
    raise ValueError(text)


def parsed(text):
    return json.loads(text, object_pairs_hook=unique_members, parse_float=Decimal, parse_constant=no_constant)


def plainly_cleaned(value):
    if isinstance(value, str):
        value = value.strip(" \t\n\r")
        return None if value in ("", "null") else value
    if isinstance(value, list):
        return [plainly_cleaned(v) for v in value]
    if isinstance(value, dict):
        found = {k: plainly_cleaned(v) for k, v in value.items()}
        return {k: v for k, v in found.items() if v is not None}
    return value


def expected(text):
    try:
        value = parsed(text or "")
    except ValueError:
        return None
    return plainly_cleaned(value) if isinstance(value, dict) else None


PAYLOADS = [
    None, "", "null", "[1]", '"text"', "{}", '{"a":1} ', '{"a":1}]', '{"a":1} {"b":2}', '{"a":NaN}', '{"a":1,"a":2}',
    '{"x":{"a":1,"\\u0061":2}}', '{"a":" x ","b":"\\t","c":" null ","d":"NULL","e":[null,""," y",{"f":null,"g":[]}]}',
    '{"t":["foo,",":null}","z"],"u":":null,","v":{"w":null}}', '{"n":12345678901234567890.123456789012345,"e":1.50E+400}',
    '{"big":' + "9" * 5000 + "}", '{" k ":"\\u00a0x\\u00a0","é":"\\ud83d\\ude00\\n日本"}', '{"half":"\\ud800"}', '{"a":tru}',
    '{"d":' + "[" * 200 + "]" * 200 + "}",
]


def test_payloads_equal_a_recursive_version(spark):
    rows = [(k, text, datetime(2026, 1, 1)) for k, text in enumerate(PAYLOADS)]
    events = spark.createDataFrame(rows, "event_id long, event_data string, ingestion_time timestamp_ntz")
    once = clean_payloads(events)
    found = {r["event_id"]: r["event_data"] for r in once.collect()}
    for k, text in enumerate(PAYLOADS):
        if text and "9" * 5000 in text:
            assert found[k] == text
            continue
        assert (found[k] and parsed(found[k])) == expected(text), text
    assert {r["event_id"]: r["event_data"] for r in clean_payloads(once).collect()} == found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_table_equals_a_recursive_version(spark, folder):
    events = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "device_events").withColumn(
        "event_id", F.monotonically_increasing_id())
    before = {r["event_id"]: r["event_data"] for r in events.collect()}
    after = {r["event_id"]: r["event_data"] for r in clean_payloads(events).collect()}
    assert before.keys() == after.keys()
    assert all((after[k] and parsed(after[k])) == expected(text) for k, text in before.items())


def test_invalid_utf8_becomes_a_replacement_character(spark):
    raw = spark.createDataFrame([(b'{"a":"x\xffy"}',)], "b binary").select(F.col("b").cast("string").alias("t"))
    assert raw.select(clean_json(F.col("t"))).first()[0] == '{"a":"x�y"}'


def test_nesting_without_end_is_invalid(spark):
    deep = "[" * 100_000 + "]" * 100_000
    assert spark.createDataFrame([(deep,)], "t string").select(clean_json(F.col("t"))).first()[0] is None
