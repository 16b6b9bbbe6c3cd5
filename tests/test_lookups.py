"""Facts and alerts completed by lookups, against plain dictionaries."""

from __future__ import annotations

import json
import os

import pytest

from strata.plans import cricket
from strata.plans.device_owners import device_alert_owners_at
from strata.plans.match_officials import store_match_officials
from strata.session import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_officials_of_every_match_have_stored_keys(spark, scratch, folder):
    files = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "match_files")
    current = cricket.current_matches(cricket.match_raw(files))
    fact = store_match_officials(spark, scratch, current).collect()
    keys = {(r.referee_name, r.referee_type): r.referee_id for r in cricket.referee_dim(current).collect()}
    expected = set()
    for r in current.selectExpr("*", "to_json(info) AS text").collect():
        info = json.loads(r.text)
        for member, kind in (("umpires", "umpire"), ("match_referees", "match_referee")):
            for name in (info.get("officials") or {}).get(member) or ():
                if name is not None:
                    expected.add((r.stg_file_name, r.stg_file_hashkey, r.stg_file_row_number, info.get("match_type_number"),
                                  keys[name, kind], name, kind))
    assert len(fact) == len(expected) and set(map(tuple, fact)) == expected
