"""The stored star schema against a plain reading of its match files. Small match files are made up for the tests."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest

from strata.plans import cricket

FILES = "file_name string, last_modified timestamp_ntz, content string"


def match_file(name: str, teams: tuple[str, str], runs: list[int], hour: int = 1, batter: str = "Ann", **info) -> tuple:
    ball = lambda n: {"bowler": "Bo", "batter": batter, "non_striker": "Cy", "runs": {"batter": n, "extras": 0, "total": n}}
    content = {"meta": {"revision": sum(runs)}, "info": {
        "dates": ["2025-03-0%d" % hour], "match_type": "T20", "teams": teams, "venue": "Oval", "outcome": {"winner": teams[0]},
        "players": {teams[0]: ["Ann", "Cy"], teams[1]: ["Bo", "Cy"]}, "toss": {"winner": teams[1], "decision": "bat"}} | info,
        "innings": [{"team": teams[0], "overs": [{"over": 0, "deliveries": [ball(n) for n in runs]}]}]}
    return name, datetime(2025, 3, 2, hour), json.dumps(content)


def test_two_versions_with_one_time_stay_apart(spark):
    files = spark.createDataFrame([match_file("a", ("Mice", "Owls"), [4]), match_file("a", ("Mice", "Owls"), [2, 4])], FILES)
    fact = cricket.match_fact(cricket.current_matches(cricket.match_raw(files)))
    assert sorted((r.total_score_by_team_a, r.bowls_played_by_team_a) for r in fact.collect()) == [(4, 1), (6, 2)]
