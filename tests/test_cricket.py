"""Cricket warehouse checked against a plain-Python reading of the match files."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter

import pytest

from strata.plans import cricket
from strata.session import read_table


class DuplicateKey(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise DuplicateKey()
    return dict(pairs)


def _strip_nulls(value):
    if isinstance(value, dict):
        return {k: _strip_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_strip_nulls(v) for v in value]
    return value


def python_current(rows):
    first = {}
    for name, modified, content in rows:
        key = (name, hashlib.md5(content.encode("utf-8")).hexdigest())
        if key not in first or modified < first[key][0]:
            first[key] = (modified, content)
    accepted = []
    for (name, md5), (modified, content) in first.items():
        text = content[1:] if content.startswith("﻿") else content
        try:
            parsed = json.loads(text, object_pairs_hook=_no_dups)
        except (DuplicateKey, ValueError):
            continue
        docs = parsed if isinstance(parsed, list) else [parsed]
        for i, doc in enumerate(docs, start=1):
            if not isinstance(doc, dict) or any(doc.get(p) is None for p in cricket.PARTS):
                continue
            accepted.append((name, md5, i, modified, _strip_nulls(doc)))
    latest = {}
    for a in accepted:
        latest[a[0]] = max(latest.get(a[0], a[3]), a[3])
    return accepted, [a for a in accepted if a[3] == latest[a[0]]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_detail_and_facts(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    files = read_table(spark, base, "match_files")
    rows = [(r.file_name, r.last_modified, r.content) for r in files.collect()]
    accepted, current = python_current(rows)

    raw = cricket.match_raw(files).collect()
    assert sorted((r.stg_file_name, r.stg_file_hashkey, r.stg_file_row_number) for r in raw) == \
        sorted(a[:3] for a in accepted)
    docs = {a[:3]: a[4] for a in accepted}
    for r in raw:
        doc = docs[(r.stg_file_name, r.stg_file_hashkey, r.stg_file_row_number)]
        for p in cricket.PARTS:
            assert json.loads(getattr(r, p)) == doc[p]

    cur = cricket.current_matches(cricket.match_raw(files))
    detail = {r.stg_file_name: r for r in cricket.match_detail(cur).collect()}
    assert len(detail) == len(current)
    balls, wide_rows, fact = 0, 0, {}
    for name, _, _, _, doc in current:
        info = doc["info"]
        d = detail[name]
        outcome = info.get("outcome", {})
        want_result = ("Result Declared" if "winner" in outcome else
                       {"tie": "Tie", "no result": "No Result"}.get(outcome.get("result"), outcome.get("result")))
        assert d.match_result == want_result
        assert d.winner == outcome.get("winner", "NA")
        ev = info.get("event", {})
        stage = str(ev["match_number"]) if "match_number" in ev else ev.get("stage", "NA")
        assert d.match_stage == stage
        teams = info["teams"]
        sides = {t: Counter() for t in teams}
        for inn in doc["innings"]:
            overs = set()
            for ov in inn.get("overs", []):
                for dl in ov.get("deliveries", []):
                    balls += 1
                    wide_rows += max(1, len(dl.get("extras", {}))) * max(1, len(dl.get("wickets", [])))
                    if inn["team"] in sides:
                        c = sides[inn["team"]]
                        c["bowls"] += 1
                        c["extras_balls"] += 1 if dl.get("extras") else 0
                        c["extra_runs"] += dl["runs"]["extras"]
                        c["fours"] += dl["runs"]["batter"] == 4
                        c["sixes"] += dl["runs"]["batter"] == 6
                        c["score"] += dl["runs"]["total"]
                        c["wickets"] += len(dl.get("wickets", []))
                        overs.add((inn["team"], ov["over"]))
            if inn["team"] in sides:
                sides[inn["team"]]["overs"] = len({o for t, o in overs}) + sides[inn["team"]].get("overs", 0)
        fact[name] = sides
    assert cricket.delivery_rows(cur).count() == balls
    assert cricket.match_deliveries(cur).count() == wide_rows
    for r in cricket.match_fact(cur).collect():
        a = fact[r.stg_file_name][r.team_a]
        assert (r.bowls_played_by_team_a, r.total_score_by_team_a, r.wicket_lost_by_team_a, r.fours_by_team_a,
                r.extra_bowls_played_by_team_a) == (a["bowls"], a["score"], a["wickets"], a["fours"],
                                                     a["extras_balls"])
