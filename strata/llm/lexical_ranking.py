"""Ranks documents for many text items at once by weighted term frequencies.

Items share many terms. Sets of terms that several items hold are mined first and become nodes of a graph, each the
sum of two earlier nodes. A document's terms are then scored once, every node is added up once, and an item's
score is the sum of the few nodes that make it up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.texts import id_and_text, small_batches, stage, table_at
from strata.llm.vector_blocks import first_columns

# Everything in ASCII but letters and digits separates terms; capitals of ASCII become small. UTF-8 writes all other
# characters in bytes above ASCII, which stay.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
ITEMS_AT_ONCE = 1000
NEAR = 8
CELLS_AT_ONCE = 4_000_000


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass
class SharingPlan:
    """How the sums of all items follow from the values of their terms.

    Values 0 to ``len(terms) - 1`` belong to the terms. ``rounds`` then adds values: each is a pair of arrays, and
    element by element their sums are the next values. ``items`` lists the values that make up each item.
    """

    terms: dict[bytes, int]
    rounds: list[tuple[np.ndarray, np.ndarray]]
    items: list[np.ndarray]

    @property
    def size(self) -> int:
        return len(self.terms) + sum(len(left) for left, _ in self.rounds)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Item scores, a row for each item, from term values, a row for each term; columns are documents."""
        nodes = np.zeros((self.size, values.shape[1]), np.int64)
        nodes[:len(values)], at = values, len(values)
        for left, right in self.rounds:
            np.add(nodes[left], nodes[right], out=nodes[at:at + len(left)])
            at += len(left)
        return np.stack([nodes[parts].sum(axis=0) for parts in self.items])


def sharing_plan(items: list[list[bytes]]) -> SharingPlan:
    """Mine term sets that several items share.

    A term's second occurrence in an item is a symbol of its own, so every item is a set of symbols. The two symbols
    that most items share are joined into one, again and again, until no two are shared. Only symbols that are
    near each other by how many items hold them are compared, so long items take no more time for each term.
    """
    terms = {term: n for n, term in enumerate(sorted({term for item in items for term in item}))}
    symbols = [[(k, terms[term]) for term, count in Counter(item).items() for k in range(count)] for item in items]
    held = Counter(symbol for item in symbols for symbol in item)
    ordered = sorted(held, key=lambda symbol: (-held[symbol], symbol))
    place = {symbol: n for n, symbol in enumerate(ordered)}
    value = [term for _, term in ordered]  # of each place, and then of each joined symbol
    rows, rounds, size = [{place[symbol] for symbol in item} for item in symbols], [], len(terms)
    while True:
        joined: dict[int, tuple[int, int]] = {}
        taken: set[int] = set()
        for pair, count in Counter(pair for row in rows for pair in _near_pairs(sorted(row))).most_common():
            if count < 2:
                break
            if taken.isdisjoint(pair):
                taken.update(pair)
                joined[pair[0]] = pair[1], len(value) + len(joined)
        if not joined:
            return SharingPlan(terms, rounds, [np.array([value[s] for s in sorted(row)], np.int64) for row in rows])
        rounds.append((np.array([value[left] for left in joined]), np.array([value[right] for right, _ in joined.values()])))
        value += range(size, size + len(joined))
        size += len(joined)
        for row in rows:
            for left in row & joined.keys():
                right, symbol = joined[left]
                if right in row:
                    row -= {left, right}
                    row.add(symbol)


def _near_pairs(row: list[int]) -> Iterator[tuple[int, int]]:
    for gap in range(1, min(NEAR, len(row))):
        yield from zip(row, row[gap:])


def term_counts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_terms`` and, for those of ``terms`` that a document holds, their numbers and frequencies."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value.get
        for batch in small_batches(batches):
            sizes, ends, found, counts = [], [0], [], []
            for text in batch.column(1).cast(pa.binary()):
                words = terms_of(text.as_py())
                held = Counter(map(number, words))
                held.pop(None, None)
                sizes.append(len(words))
                found += held.keys()
                counts += held.values()
                ends.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 *(pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (found, counts))],
                ["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _best_documents(counted: DataFrame, plan: SharingPlan, weights: np.ndarray, texts: int, length: int, k: int) -> DataFrame:
    """``item`` (its place in the plan), ``doc_id`` and ``score``: the ``k`` best documents of every task."""
    sent = counted.sparkSession.sparkContext.broadcast((plan, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights = sent.value
        ids, best = np.zeros((2, len(plan.items), 0), np.int64)
        for batch in small_batches(batches, max(16, CELLS_AT_ONCE // plan.size)):
            batch = pa.Table.from_batches([batch]).sort_by("doc_id").combine_chunks()
            terms, counts = (batch[c].combine_chunks() for c in ("terms", "counts"))
            doc = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())
            term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            size = 75 + 25 * batch["n_terms"].to_numpy() * texts // length
            values = np.zeros((len(plan.terms), len(batch)), np.int64)
            values[term, doc] = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * size[doc]))
            scores = plan.totals(values)
            at = first_columns(scores, k)
            ids = np.concatenate([ids, batch["doc_id"].to_numpy()[at]], axis=1)
            best = np.concatenate([best, np.take_along_axis(scores, at, 1)], axis=1)
            order = np.lexsort((ids, -best), axis=1)[:, :k]
            ids, best = np.take_along_axis(ids, order, 1), np.take_along_axis(best, order, 1)
        item, place = np.nonzero(best > 0)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (item, ids[item, place], best[item, place])],
                                         ["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: every item's ``k`` best documents, scores above 0.

    Terms are runs of letters, digits and non-ASCII characters, of which only A-Z are lower-cased. A document scores
    for every term of the item, repeats included: rare terms weigh more, repeats in the document count less and
    less, and long documents need more of them. All is whole-number arithmetic; equal scores go by ``doc_id``.

    Null and empty texts have no terms and match nothing, as items too. Documents that repeat an id are ranked each,
    and items that repeat an id get a list each. Items are read in groups of at most ``ITEMS_AT_ONCE``, whose terms
    are sent to the executors; documents are read once for each group. Empty tables give no rows.
    """
    texts = id_and_text(docs, id_col, text_col)
    numbered = stage(items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where(
        "text IS NOT NULL").withColumn("row", F.monotonically_increasing_id()), "items")
    groups = max(1, -(-numbered.count() // ITEMS_AT_ONCE))
    found = None
    for group in range(groups):
        rows = numbered.where(F.pmod(F.xxhash64("row"), F.lit(groups)) == group).collect()
        ranked = _ranked(texts, [(row["item_id"], terms_of(row["text"].encode())) for row in rows], k)
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _ranked(texts: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    spark, items = texts.sparkSession, [(i, terms) for i, terms in items if terms]
    names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(items)], "item long, item_id long")
    if not items:
        return names.selectExpr("item_id", "1 AS rank", "0L AS doc_id", "0L AS score")
    plan = sharing_plan([terms for _, terms in items])
    counted = stage(term_counts(texts, plan.terms), "term-counts")
    total = counted.where("n_terms > 0").agg(F.count("*").alias("texts"), F.sum("n_terms").alias("length")).first()
    holding = np.zeros(len(plan.terms), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total["texts"] + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    best = _best_documents(counted, plan, weights, total["texts"], total["length"] or 1, k)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(
        F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_ranking_at(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_documents(table_at(spark, base, "documents"), table_at(spark, base, "benchmark"))
