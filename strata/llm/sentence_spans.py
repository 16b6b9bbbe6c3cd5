"""Removing repeated passages: sentences that stand elsewhere already, several in a row.

Every run of ``SENTENCES`` consecutive sentences is hashed and counted over all documents. A passage keeps its first
place (smallest document id, then position); sentences covered by any later occurrence go.

A quoted passage may begin and end within a sentence and hold fewer whole ones. So runs of ``LEAST_WORDS`` words are
hashed as well. They begin at words that their hash picks, which are the same wherever the passage stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import (
    KeyFilter, WordHashes, doc_batches, held_by_worker, id_and_text, later_places, range_hashes, signed, small_batches,
    stage, table_at, without_ranges,
)

SENTENCES = 3
LEAST_WORDS = 32
WINDOW = 12
SENTENCE_END = tuple(".!?…。！？")
CLOSING = "\"'”’»)]"
WORD = re.compile(r"\S+")
RUNS = "run long, doc_id long, start long, end long"


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` values in a row, by doubling."""
    held = 1
    while held < width:
        step = min(held, width - held)
        values, held = pick(values[:-step], values[step:]), held + step
    return values


def picked_words(words: np.ndarray) -> np.ndarray:
    """Positions of words that have the least hash of some ``WINDOW`` words in a row (all of them if equal).

    Any ``WINDOW`` words hold one, and a passage of ``WINDOW + LEAST_WORDS - 1`` words always holds a whole run.
    """
    if len(words) < WINDOW:
        return np.empty(0, np.int64)
    edge = np.zeros(WINDOW - 1, np.uint64)
    least = np.concatenate([edge, sliding(words, WINDOW, np.minimum), edge])
    return np.flatnonzero(sliding(least, WINDOW, np.maximum) == words)


def passage_runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and end of every run of sentences, and of the runs of words that begin at picked words."""
    words = held_by_worker("sentence words", lambda: WordHashes(
        mark=lambda word: word.rstrip(CLOSING).endswith(SENTENCE_END))).of(text.split())
    count = len(words)
    borders = np.concatenate([[0], np.flatnonzero(words[:-1] & np.uint64(1)) + 1, [count]])
    picked = picked_words(words)
    picked = picked[picked + LEAST_WORDS <= count]
    starts = np.concatenate([borders[:-SENTENCES], picked])
    ends = np.concatenate([borders[SENTENCES:], picked + LEAST_WORDS])
    return range_hashes(words, starts, ends), starts, ends


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = [(signed(runs), np.full(len(runs), doc_id), starts, ends) for doc_id, (runs, starts, ends) in (
            (doc_id, passage_runs(text)) for doc_id, text in doc_batches([batch]))]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*rows, strict=True)],
                                             ["run", "doc_id", "start", "end"])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``start``, ``end`` (word positions) of every occurrence of a run but its first.

    Runs are stored once and counted by hash alone. Only the rows of runs that may recur, found with a bit table of
    fixed size, are then joined with the exact first places.
    """
    runs = stage(id_and_text(docs, id_col, text_col).mapInArrow(_run_rows, RUNS), "runs")
    counted = runs.groupBy("run").count().where(F.col("count") > 1)
    sent = docs.sparkSession.sparkContext.broadcast(KeyFilter.build(counted, "run"))

    def may_recur(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sent.value.has(batch.column(0).to_numpy().view(np.uint64))))

    return later_places(stage(runs.mapInArrow(may_recur, RUNS), "repeated-runs"), "run")


def cut_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text without ranges of words and the white space behind them."""
    places = [match.start() for match in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in ranges:
        kept.append(text[at:places[start]])
        at = places[end]
    return "".join([*kept, text[at:]])


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its text less repeated passages: ``doc_id``, ``removed`` (words) and ``text``.

    Null and empty texts, and texts of fewer than three sentences and 32 words, stay as they are (null as empty). A
    repeated sentence of under 32 words stays too, unless its neighbours recur with it. Of a passage that begins or
    ends within a sentence, up to 11 words at that end can stay.
    Rows with the same id are one document, so they aren't repeats of each other. Passages that recur within one
    document go too, but for the first.
    """
    return without_ranges(docs, repeated_spans(docs, id_col, text_col), cut_words, id_col, text_col)


def remove_repeated_spans_at(spark: SparkSession, base: str) -> DataFrame:
    """All documents less repeated passages."""
    return remove_repeated_spans(table_at(spark, base, "documents"))
