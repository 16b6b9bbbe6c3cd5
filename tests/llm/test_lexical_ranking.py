"""Lexical ranking against a plain loop, and the sums of the sharing plan against direct sums."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from strata.llm import lexical_ranking as ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Made up for the test, with odd cases, ties, copies and repeats.
WORDS = "the of and river stone Čas été naïve MIXED Case x1 x2 42 rare once twice".split()


def made_up_texts(count: int, seed: int) -> list[str]:
    draw = np.random.default_rng(seed)
    weights = 1 / np.arange(1, len(WORDS) + 1)
    return [" -".join(draw.choice(WORDS, int(draw.integers(1, 40)), p=weights / weights.sum())) for _ in range(count)]


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(plain_terms(text))) for i, text in docs]
    texts, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item, text in items:
        scored = []
        for i, count in counts:
            score = 0
            for term in plain_terms(text):
                if count[term]:
                    holding = sum(term in c for _, c in counts)
                    weight = math.floor(1000 * math.log((2 * texts + 2) / (2 * holding + 1)))
                    size = 100 - 25 + 25 * count.total() * texts // length
                    score += weight * (1000000000 * count[term] // (1000 * count[term] + 12 * size))
            if score > 0:
                scored.append((-score, i))
        out += [(item, n, i, -score) for n, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def ranked(spark, docs: list[tuple], items: list[tuple], k: int = 20) -> list[tuple]:
    left = spark.createDataFrame([(*d, "item", 1) for d in docs], "doc_id long, text string, item_id string, score int")
    right = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    return sorted(tuple(r) for r in ranking.ranked_documents(left, right, k).collect())


def test_ranking_equals_a_plain_loop(spark, monkeypatch):
    texts = made_up_texts(120, 1)
    docs = [*enumerate(texts), (200, None), (201, ""), (202, " ?! "), (203, texts[0]), (204, texts[0]), (205, "river " * 50_000)]
    items = [*enumerate([*made_up_texts(12, 2), texts[0], "unseen words", "", None, "rare rare RARE rare"])]
    expected = plain_ranking(docs, items, 20)
    assert ranked(spark, docs, items) == expected
    monkeypatch.setattr(ranking, "ITEMS_AT_ONCE", 5)
    monkeypatch.setattr(ranking, "CELLS_AT_ONCE", 1)
    assert ranked(spark, docs, items) == expected
    assert ranked(spark, docs, items, k=3) == plain_ranking(docs, items, 3)


def test_empty_tables_match_nothing(spark):
    assert ranked(spark, [], [(1, "river")]) == []
    assert ranked(spark, [(1, "river")], []) == []
    assert ranked(spark, [(1, None)], [(1, "river"), (2, None)]) == []


def test_repeated_ids_are_ranked_each(spark):
    docs = [(1, "river stone"), (1, "river"), (2, "sand")]
    found = ranked(spark, docs, [(5, "river"), (5, "river")])
    assert [r[:3] for r in found] == [(5, 1, 1), (5, 1, 1), (5, 2, 1), (5, 2, 1)]


def test_shared_terms_are_added_up_once():
    common = [b"a", b"b", b"b", b"c", b"d"]
    items = [[*common, b"e"], [*common, b"f", b"f"], [b"g", *common], [b"g"], common]
    plan = ranking.sharing_plan(items)
    values = np.arange(1, 1 + 3 * len(plan.terms)).reshape(len(plan.terms), 3) ** 2
    direct = [sum(values[plan.terms[term]] for term in item) for item in items]
    assert (plan.totals(values) == direct).all()
    assert [len(parts) for parts in plan.items] == [2, 3, 2, 1, 1]
    assert sum(len(left) for left, _ in plan.rounds) == 4
