"""Finding benchmark passages in documents by greedy string tiling.

Documents and benchmark items that share runs of five words are compared: the longest run common to both is
marked, again and again, until none of five words is left outside the marks. An item counts as contained if marks
cover ``LEAST_COVER`` of its words, in whatever order its parts stand in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import (
    KeyFilter, WordHashes, doc_batches, held_by_worker, id_and_text, ngram_hashes, plain_word, signed, stage, table_at,
)

SEED_WORDS = 5
LEAST_COVER = 0.8


def _hashes(text: str) -> np.ndarray:
    return held_by_worker("plain words", lambda: WordHashes(plain_word)).of(text.split())


def longest_common_run(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int]:
    """Length and both places of a longest common run of ``SEED_WORDS`` to ``most`` words; length 0 if there is none.

    Runs of one length are compared by Karp-Rabin hashes; a common run contains shorter ones, so the length can be
    found by halving.
    """
    found, low, high = (0, 0, 0), SEED_WORDS, min(most, len(item), len(text))
    while low <= high:
        size = (low + high) // 2
        ours, theirs = ngram_hashes(item, size), ngram_hashes(text, size)
        both = np.flatnonzero(np.isin(theirs, ours))
        same = ((np.flatnonzero(ours == theirs[at])[0], at) for at in both)
        place = next(((i, at) for i, at in same if np.array_equal(item[i:i + size], text[at:at + size])), None)
        if place:
            found, low = (size, *place), size + 1
        else:
            high = size - 1
    return found


def tiles(item: np.ndarray, text: np.ndarray) -> list[int]:
    """Lengths of the runs that greedy tiling marks, longest first."""
    item, text, out = item.copy(), text.copy(), []
    size = len(item)
    while True:
        size, i, at = longest_common_run(item, text, size)
        if not size:
            return out
        out.append(size)
        # Marked words turn into values that occur nowhere else, so no later run contains them.
        item[i:i + size] = np.arange(size, dtype=np.uint64) + np.uint64(len(out) << 32)
        text[at:at + size] = np.arange(size, dtype=np.uint64) + np.uint64(len(out) << 32 | 1 << 31)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item_id, text in doc_batches([batch]):
            words = _hashes(text)
            seeds = ngram_hashes(words, SEED_WORDS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seeds), item_id)), pa.array(signed(seeds)),
                 pa.array(np.full(len(seeds), len(words)))], ["item_id", "seed", "size"])


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: ``doc_id``, ``item_id``, ``cover`` and ``tiles``.

    Words are compared in lower case without punctuation around them. Nulls count as empty; items of fewer than five
    words can't be told from chance and match nothing. Rows that repeat an id give one pair.
    """
    spark = docs.sparkSession
    bench = id_and_text(items, item_id_col, item_text_col)
    seeds = stage(bench.mapInArrow(_seeds, "item_id long, seed long, size long"), "seeds")
    sent = spark.sparkContext.broadcast(KeyFilter.build(seeds, "seed"))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in doc_batches([batch]):
                found = ngram_hashes(_hashes(text), SEED_WORDS)
                found = np.unique(found[sent.value.has(found)])
                if len(found):
                    rows.append((doc_id, text, signed(found)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([r[2] for r in rows], pa.list_(pa.int64()))], ["doc_id", "text", "seeds"])

    found = stage(id_and_text(docs, id_col, text_col).mapInArrow(
        suspects, "doc_id long, text string, seeds array<long>"), "suspects").dropDuplicates(["doc_id"])
    # A tile of n words holds n - 4 seeds, so enough cover needs at least one seed for every five words of it.
    pairs = found.select("doc_id", F.explode("seeds").alias("seed")).join(seeds, "seed").groupBy(
        "doc_id", "item_id").agg(F.count("*").alias("shared"), F.max("size").alias("size")).where(
        F.col("shared") * SEED_WORDS >= F.col("size") * LEAST_COVER).select("doc_id", "item_id")
    both = pairs.join(found.select("doc_id", "text"), "doc_id").join(
        bench.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("item_id"), F.col("text").alias("item")), "item_id")
    return both.select("doc_id", "text", "item_id", "item").mapInArrow(
        _tiled, "doc_id long, item_id long, cover double, tiles int").where(F.col("cover") >= LEAST_COVER)


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cover, count = [], []
        for (_, text), item in zip(doc_batches([batch]), batch.column(3).to_pylist(), strict=True):
            words = _hashes(item)
            marked = tiles(words, _hashes(text))
            cover.append(sum(marked) / len(words))
            count.append(len(marked))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(cover, pa.float64()),
                                          pa.array(count, pa.int32())], ["doc_id", "item_id", "cover", "tiles"])


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that contain a benchmark item; all columns stay as they are."""
    dropped = stage(contained_items(docs, items, id_col, text_col).select(
        F.col("doc_id").alias("_dropped_id")).distinct(), "dropped")
    return docs.join(dropped, docs[id_col] == dropped["_dropped_id"], "left_anti")


def contained_items_at(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contained_items(table_at(spark, base, "documents"), table_at(spark, base, "benchmark"))
