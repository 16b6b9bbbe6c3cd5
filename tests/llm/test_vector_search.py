"""Vector search and hard negatives against plain loops over small tables."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import hard_negatives as negatives
from strata.llm import impact_search as search
from strata.llm.vector_blocks import first_columns

SCHEMA = "vec_id long, embedding array<float>, label int, row string, x int, block string"


def made_up_vectors(count: int, seed: int, spread: float = 0.3) -> list[tuple]:
    """Vectors with copies, ties, odd values and clashing extra columns."""
    draw = np.random.default_rng(seed)
    rows = []
    for k in range(count):
        x = [float(v) for v in draw.normal(0, spread, 6).astype(np.float32)]
        if k % 3 == 0:
            x = [0.5, 0.25, -0.125, 0.0, 0.0, 1.0]
        rows.append((k, x, int(draw.integers(0, 4)), "r", 7, "b"))
    rows[5] = (5, None, 1, None, None, None)
    rows[7] = (7, [0.1, None, 0.2, 0.3, 0.1, 0.1], 1, "r", 7, "b")
    rows[11] = (11, [0.1, math.nan, 0.2, 0.3, 0.1, 0.1], 1, "r", 7, "b")
    rows[13] = (13, [0.1, math.inf, 0.2, 0.3, 0.1, 0.1], 1, "r", 7, "b")
    rows[14] = (14, [0.9, 0.4], 1, "r", 7, "b")
    rows[17] = (17, [0.3] * 6, None, "r", 7, "b")
    rows[19] = (19, [], 2, "r", 7, "b")
    return rows


def whole(rows: list[tuple], factor: int) -> list[tuple]:
    return [(i, [math.floor(factor * v) for v in x], label) for i, x, label, *_ in rows
            if x is not None and all(v is not None and math.isfinite(v) for v in x)]


def inner(a: list[int], b: list[int]) -> int:
    return sum(p * q for p, q in zip(a, b, strict=False))


def plain_search(rows: list[tuple], step: int, k: int) -> set[tuple]:
    usable, out = whole(rows, 64), set()
    for i, x, _ in usable:
        if i % step == 0:
            best = sorted((-inner(x, y), j) for j, y, _ in usable if j != i)[:k]
            out |= {(i, n, j, -score) for n, (score, j) in enumerate(best, 1)}
    return out


def plain_negatives(rows: list[tuple], step: int) -> set[tuple]:
    usable, out = [r for r in whole(rows, 256) if r[2] is not None], set()
    for i, x, label in usable:
        if i % step:
            continue
        scored = sorted((-inner(x, y), j, other) for j, y, other in usable)
        for positive, j, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
            window = [(s, n) for s, n, other in scored
                      if other != label and 80 * -positive <= 100 * -s <= 100 * -positive][:5]
            out |= {(i, j, rank, n, -positive, -s) for rank, (s, n) in enumerate(window, 1)}
    return out


@pytest.mark.parametrize(("count", "block", "k"), [(300, 64, 20), (300, 4096, 3), (25, 4096, 40)])
def test_search_equals_a_plain_loop(spark, monkeypatch, count, block, k):
    monkeypatch.setattr(search, "BLOCK_ROWS", block)
    monkeypatch.setattr(search, "QUERY_ROWS", 10)
    rows = made_up_vectors(count, seed=k)
    found = search.top_matches(spark.createDataFrame(rows, SCHEMA), "vec_id % 5 = 0", k).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_search(rows, 5, k)


def test_search_stops_early_and_stays_exact():
    draw = np.random.default_rng(1)
    vectors, queries = (draw.normal(0, 8, (n, 64)).astype(np.int64) for n in (3000, 40))
    level = np.frexp(np.abs(vectors))[1]
    added = []

    class Part(np.ndarray):
        def __rmatmul__(self, other):
            added.append(1)
            return other @ self.view(np.ndarray)

    bands = [np.where(level == n, vectors, 0).T.astype(np.float32) for n in np.unique(level)[::-1] if n]
    at, scores = search.best_of_block([b.view(Part) for b in bands], np.zeros((40, 3000), bool), queries.astype(np.float32), 10)
    plain = queries @ vectors.T
    assert (scores == -np.sort(-plain, axis=1)[:, :10]).all()
    assert (np.take_along_axis(plain, at, 1) == scores).all()
    assert 0 < len(added) < len(bands)


def test_repeated_ids_each_take_part(spark):
    rows = [(0, [1.0, 0.0], 0), (0, [0.0, 1.0], 0), (1, [1.0, 0.0], 0), (1, [0.5, 0.5], 0)]
    found = search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), "vec_id = 0", 5)
    assert sorted(tuple(r) for r in found.collect()) == [
        (0, 1, 1, 2048), (0, 1, 1, 4096), (0, 2, 1, 0), (0, 2, 1, 2048)]


def test_very_large_components_are_held_at_a_limit(spark):
    rows = [(0, [1e300, 1.0], 0), (1, [-1e300, 0.0], 0), (2, [1.0, 1.0], 0)]
    found = search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), "vec_id = 0")
    assert [tuple(r)[2:] for r in found.orderBy("rank").collect()] == [(2, 64 * 2 ** 26 + 4096), (1, -2 ** 52)]


@pytest.mark.parametrize(("count", "block"), [(400, 64), (400, 8192), (30, 8192)])
def test_hard_negatives_equal_a_plain_loop(spark, monkeypatch, count, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 16)
    rows = made_up_vectors(count, seed=count + block)
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 4 = 0").collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_negatives(rows, 4)
    assert found


def test_windows_without_rows_give_nothing(spark):
    one = [(0, [1.0], 1), (1, [1.0], 2), (2, [0.9], 2)]
    table = spark.createDataFrame(one, "vec_id long, embedding array<double>, label int")
    assert negatives.hard_negatives(table, "vec_id = 0").count() == 0
    assert negatives.hard_negatives(table, "vec_id = 1").count() == 0  # the other label scores higher than the positive
    assert [tuple(r) for r in negatives.hard_negatives(table, "vec_id = 2").collect()] == [(2, 1, 1, 0, 58880, 58880)]


def test_empty_tables_give_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert search.top_matches(table, "vec_id % 5 = 0").count() == 0
    assert negatives.hard_negatives(table, "vec_id % 5 = 0").count() == 0


def test_first_columns_orders_ties_by_position():
    scores = np.array([[1, 5, 5, 5, 0], [2, 2, 2, 2, 2], [-np.inf, 3, -np.inf, 4, 4]], float)
    assert first_columns(scores, 2).tolist() == [[1, 2], [0, 1], [3, 4]]
    assert first_columns(scores, 9).tolist()[0] == [1, 2, 3, 0, 4]
