"""Standings and career totals against plain loops over the match documents."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pytest

from strata.plans import cricket, match_reports
from strata.session import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def current(spark, request):
    files = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param), "match_files")
    return cricket.current_matches(cricket.match_raw(files))


def documents(current) -> list[tuple[dict, list]]:
    rows = current.selectExpr("to_json(info) AS info", "to_json(innings) AS innings").collect()
    return [(json.loads(r.info), json.loads(r.innings)) for r in rows]


def deliveries(innings: dict) -> list[dict]:
    return [ball for over in innings.get("overs") or () for ball in over.get("deliveries") or ()]


def legal(ball: dict) -> bool:
    return not {"wides", "noballs"} & set(ball.get("extras") or ())


def test_standings_match_a_plain_count(current):
    table = defaultdict(lambda: {"won": 0, "lost": 0, "tied": 0, "no_result": 0, "made": [0, 0.0], "given": [0, 0.0]})
    for info, innings in documents(current):
        outcome = info.get("outcome") or {}
        for team in {t for t in (info.get("teams") or [])[:2] if t is not None}:
            season = info.get("season")
            row = table[(info.get("event") or {}).get("name"), None if season is None else str(season), info.get("match_type"),
                        info.get("gender"), team]
            winner = outcome.get("winner")
            kind = "won" if winner == team else "lost" if winner is not None else \
                "tied" if outcome.get("result") == "tie" else "no_result"
            row[kind] += 1
            for inn in innings if kind != "no_result" else ():
                side, thrown = row["made" if inn.get("team") == team else "given"], deliveries(inn)
                side[0] += sum(ball["runs"]["total"] for ball in thrown)
                side[1] += info["overs"] if sum(len(ball.get("wickets") or ()) for ball in thrown) >= 10 else \
                    sum(map(legal, thrown)) / info.get("balls_per_over", 6)
    found = {tuple(r)[:5]: r for r in match_reports.match_standings(current).collect()}
    assert found.keys() == table.keys()
    for key, row in table.items():
        won, lost, tied, none = (row[k] for k in ("won", "lost", "tied", "no_result"))
        assert tuple(found[key])[5:11] == (won + lost + tied + none, won, lost, tied, none, 2 * won + tied + none)
        made, given = row["made"], row["given"]
        rate = made[0] / made[1] - given[0] / given[1] if made[1] and given[1] else None
        assert found[key].net_run_rate == rate or math.isclose(found[key].net_run_rate, rate, abs_tol=1e-9)


def test_career_totals_match_a_plain_count(current):
    stats = defaultdict(lambda: [0] * 7)
    for info, innings in documents(current):
        for team, names in (info.get("players") or {}).items():
            for name in set(names or ()):
                row = stats[info.get("match_type"), team, name]
                row[0] += 1
                for inn in innings if name is not None else ():
                    for ball in deliveries(inn):
                        extras, wickets = ball.get("extras") or {}, ball.get("wickets") or []
                        if inn.get("team") == team:
                            if ball.get("batter") == name:
                                row[1] += ball["runs"]["batter"]
                                row[2] += "wides" not in extras
                            row[3] += sum(w.get("player_out") == name for w in wickets)
                        elif ball.get("bowler") == name:
                            row[4] += legal(ball)
                            row[5] += ball["runs"]["total"] - sum(extras.get(k, 0) for k in match_reports.NOT_CONCEDED)
                            row[6] += sum(w.get("kind") in match_reports.BOWLER_WICKETS for w in wickets)
    found = {tuple(r)[:3]: list(r)[3:] for r in match_reports.player_career_stats(current).collect()}
    assert found == dict(stats)
