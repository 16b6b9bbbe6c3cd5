"""Exact summaries against sorted lists."""

from __future__ import annotations

import statistics

import numpy as np

from strata.operators.summaries import value_summary


def test_summaries_of_hot_and_odd_groups(spark):
    draw = np.random.default_rng(3)
    groups = {"hot": draw.normal(size=5000).tolist(), "ties": [2.0] * 50 + [3.0] * 49, "one": [7.5], "two": [1.0, 2.0],
              None: [5.0, 1.0, 9.0], "equal": [4.0] * 10}
    rows = [(g, k, v) for g, values in groups.items() for k, v in enumerate(values)]
    found = value_summary(spark.createDataFrame(rows, "g string, k int, v double").repartition(5), ["g"], "v").collect()
    assert len(found) == len(groups)
    for r in found:
        values = groups[r.g]
        assert (r.n, r.min, r.max) == (len(values), min(values), max(values))
        assert np.allclose([r.q1, r.median, r.q3], np.percentile(values, [25, 50, 75]), rtol=1e-12)
        assert abs(r["mean"] - statistics.fmean(values)) < 1e-9
        assert r.stddev is None if len(values) == 1 else abs(r.stddev - statistics.stdev(values)) < 1e-9


def test_no_rows_give_no_groups(spark):
    assert value_summary(spark.createDataFrame([], "g string, v double"), ["g"], "v").count() == 0
