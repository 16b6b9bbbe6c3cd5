"""Helpers shared by the corpus operators: narrow inputs, staged tables, word hashes and key filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_job_folder

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))
LONGEST_KEPT_WORD = 64
FREQUENT_SHARE = 1000


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator reads, renamed; a null text counts as empty.

    Other columns of ``docs``, whatever their names, never meet the operator's own.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Cuts the lineage, so a lost executor costs one stage, and tells the planner the table's real size.
    """
    path = new_job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_HELD: dict = {}


def held_by_worker(key: object, make: Callable[[], object]):
    """What ``make`` returns, kept in this Python worker between tasks.

    Workers outlive a job, so only the table used last is kept: another operator's would take memory for nothing.
    """
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def forget_held() -> None:
    """Free what an earlier operator keeps in this worker, for one that needs no table of its own."""
    _HELD.clear()


class WordHashes(dict):
    """64-bit hash per word, computed once per distinct word while the table has room.

    ``key`` turns a word into the text that is hashed, so that spellings which should match share a hash. If
    ``mark`` is given, the lowest bit tells whether it holds for the word.
    """

    def __init__(self, key=lambda word: word, mark=None, limit: int = 200_000):
        super().__init__()
        self.key, self.mark, self.limit = key, mark, limit

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(self.key(word).encode("utf-8", "surrogatepass"))
        if self.mark:
            value = value & ~1 | self.mark(word)
        if len(word) <= LONGEST_KEPT_WORD:
            self[word] = value
        return value

    def of(self, words: list[str]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def plain_word(word: str) -> str:
    """Lower case without surrounding punctuation; a word of punctuation only stays as it is."""
    lowered = word.lower()
    return lowered.strip(".,;:!?\"'()[]{}<>«»„“”‘’…*_-–—") or lowered


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Karp-Rabin hash of every ``n`` consecutive items, modulo 2**64; empty if there are fewer."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * HASH_BASE + hashes[k:k + count]
    return out ^ (out >> np.uint64(29))


def range_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Karp-Rabin hash of the items from each start up to its end, modulo 2**64, in any position and of any length."""
    count = len(hashes)
    sums = np.zeros(count + 1, np.uint64)
    np.cumsum(hashes * np.multiply.accumulate(np.full(count, HASH_BASE)), out=sums[1:])
    shifts = np.multiply.accumulate(np.full(count + 1, INVERSE_BASE))
    found = (sums[ends] - sums[starts]) * shifts[starts]
    return found ^ (found >> np.uint64(29))


class KeyFilter:
    """A bit table over 64-bit keys: never misses a key it was built from, rarely passes another.

    Its size depends only on ``bits``, so it can be broadcast however many keys there are. With very many keys
    more rows pass, and the exact join that follows every use has more to do; results stay the same.
    """

    SHIFT_BITS = 26

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def build(cls, keys: DataFrame, key: str) -> KeyFilter:
        """Bits are set in the executors; at most 2**26 bits (8 MiB) reach the driver."""
        # Spark's bitmap buckets count positions from 1.
        slot = F.shiftrightunsigned(F.col(key), 64 - cls.SHIFT_BITS) + 1
        parts = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        table = np.zeros(1 << (cls.SHIFT_BITS - 3), np.uint8)
        for row in parts.collect():
            bits = np.frombuffer(row["bits"], np.uint8)
            table[(row["bucket"] - 1) * len(bits):row["bucket"] * len(bits)] = bits
        return cls(table)

    def has(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - self.SHIFT_BITS)
        return (self.table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed longs that Spark stores."""
    return values.view(np.int64)


def later_places(places: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``start``, ``end`` of every place of a key but its first, less what overlaps the first.

    ``places`` is a stored table. A key that holds over a ``FREQUENT_SHARE``-th of all places would fill one task of
    the join. There are fewer than ``FREQUENT_SHARE`` such keys, whatever the table holds, so they are broadcast.
    """
    firsts = stage(places.groupBy(key).agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias(
        "places")).where("places > 1"), "first-places")
    frequent = F.col("places") * FREQUENT_SHARE > places.count()
    often = F.broadcast(firsts.where(frequent))
    found = places.join(often, key).unionByName(
        places.join(often, key, "left_anti").join(firsts.where(~frequent), key))
    own = F.col("doc_id") == F.col("first.doc_id")
    return found.where(~own | (F.col("start") != F.col("first.start"))).select(
        "doc_id", F.when(own, F.greatest("start", "first.end")).otherwise(F.col("start")).alias("start"), "end")


def without_ranges(docs: DataFrame, removed: DataFrame, cut: Callable[[str, list[tuple[int, int]]], str],
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``removed`` (how many units went) and the ``text`` that ``cut`` leaves.

    ``removed`` has ranges of units ``doc_id``, ``start``, ``end``, which may overlap. A document's ranges are as
    many as its own units at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, texts = [], []
            for (_, text), found in zip(doc_batches([batch]), batch.column(2).to_pylist(), strict=True):
                ranges = merged([(r["start"], r["end"]) for r in found or ()])
                counts.append(sum(end - start for start, end in ranges))
                texts.append(cut(text, ranges) if ranges else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()),
                                              pa.array(texts, pa.string())], ["doc_id", "removed", "text"])

    ranges = removed.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    return id_and_text(docs, id_col, text_col).join(ranges, "doc_id", "left").select(
        "doc_id", "text", "ranges").mapInArrow(run, "doc_id long, removed long, text string")


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def doc_batches(batches: Iterator) -> Iterator[tuple[int, str]]:
    """(doc_id, text) of every row of Arrow batches made from ``id_and_text``."""
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        for k, doc_id in enumerate(ids):
            yield doc_id, texts[k].as_py()


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task never holds many results at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def table_at(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")

