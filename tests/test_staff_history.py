"""Staff history against a plain loop, in any order of arrival. Small exports are made up for the tests."""

from __future__ import annotations

import os
import random
from datetime import datetime
from itertools import groupby

import pytest

from strata.operators.relational import with_previous
from strata.plans.staff_history import VALUES

FILES = "file_name string, last_modified timestamp_ntz, content string"
HEADER = "employee_id,full_name,department,salary,tax_code,tax_exemption,performance_rating,bonus,hire_date,updated_at"


def plain_history(rows: list) -> set[tuple]:
    """``rows``: good rows with file time, name and position."""
    earliest, best = datetime.min, {}
    for r in rows:
        if r.employee_id is not None:
            key, rank = (r.employee_id, r.updated_at or earliest), (r.last_modified, r.file_name, r.file_row_number)
            if key not in best or rank > best[key][0]:
                best[key] = rank, r
    out = set()
    for employee, times in groupby(sorted(best), key=lambda key: key[0]):
        found = []
        for key in times:
            values = tuple(best[key][1][c] for c in VALUES)
            if not found or found[-1][0] != values:
                found.append((values, best[key][1].updated_at))
        ends = [start for _, start in found[1:]] + [None]
        out |= {(employee, *values, start, end, k == len(found) - 1)
                for k, ((values, start), end) in enumerate(zip(found, ends, strict=True))}
    return out


def export(name: str, hour: int, *lines: tuple) -> tuple:
    """Lines are employee, department and day of update, the day perhaps empty."""
    body = [f"{e},Name {e},{d},1000,A,0,3,0,2020-01-01,{f'2025-01-{u:02} 00:00:00' if u else ''}" for e, d, u in lines]
    return f"hr/staff/staff_export_{name}.csv", datetime(2025, 2, 1, hour), "\n".join([HEADER, *body, ""])


EXPORTS = [
    export("a", 1, (1, "Ops", 1), (2, "Ops", 1), (3, "Ops", 0)),
    export("b", 2, (1, "Ops", 5), (2, "Law", 5), (3, "Ops", 4), (2, "Law", 6)),
    export("late", 3, (1, "Art", 3), (2, "Ops", 4), (3, "Law", 4), (1, "Ops", 9)),
    export("same day", 0, (1, "Law", 5), (1, "Law", 9)),
]


def rows_of(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_previous_row_within_a_very_frequent_key(spark):
    rows = [(1 if k % 3 else k, k) for k in range(3000)] + [(None, 5), (None, 6)]
    found = with_previous(spark.createDataFrame(rows, "g int, v int").repartition(7), ["g"], ["v"], ["v"]).collect()
    last, expected = {}, set()
    for g, v in sorted(rows, key=lambda r: r[1]):
        expected.add((g, v, last.get(g)))
        last[g] = v
    assert {(r.g, r.v, r.previous and r.previous.v) for r in found} == expected
