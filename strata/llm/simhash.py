"""Near duplicates by SimHash fingerprints, found through the anchors of a covering code.

Two 23-bit parts of a fingerprint are covered by the binary Golay code: every 23-bit word lies within 3 bits of
exactly one of its 4,096 code words. A fingerprint's home is the pair of code words nearest to its two parts.
One that differs in up to 2 bits lies within 3 bits plus its own difference of the same pair, so each fingerprint
is copied to every pair within that distance (61 on average), and homes meet copies per anchor pair: none of the
links can be missed. Anchor pairs number 16.7 million, which keeps the meetings few.

Thousands of slightly different copies of one text can share an anchor. Where an anchor is the home of more than
``CROWD`` fingerprints, its members are linked through all words within 1 bit instead: fingerprints that share
such a word differ in at most 2 bits, and all that differ in at most 2 bits share one. That needs 65 rows a
fingerprint and one link each, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.texts import doc_batches, forget_held, held_by_worker, id_and_text, stage, table_at

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
CROWD = 64
PART_BITS, RADIUS = 23, 3
GOLAY = 0b101011100011
BLOCK = 1 << 15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each of 64 bits is the majority over the hashes of all shingles; 0 without any word."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:len(words) - size]]).tolist()
    ends = (ends[size - 1:] - 1).tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for k in range(0, len(starts), BLOCK):
        hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts[k:k + BLOCK], ends[k:k + BLOCK])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of every whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_held()
        for batch in batches:
            prints = np.array([fingerprint(text, shingle_words) for _, text in doc_batches([batch])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, fingerprint long")


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the code's polynomial; 0 for code words."""
    rest = words.copy()
    for bit in range(PART_BITS - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY << (bit - 11)), rest)
    return rest


def _all_syndromes() -> np.ndarray:
    """Syndromes of all words; that of a sum is the sum of its parts', so each bit doubles the table."""
    table = np.zeros(1, np.int16)
    for syndrome in _syndromes(1 << np.arange(PART_BITS, dtype=np.int64)).astype(np.int16):
        table = np.concatenate([table, table ^ syndrome])
    return table


def _offsets() -> tuple[list[list[np.ndarray]], np.ndarray]:
    found: list[list[list[int]]] = [[[] for _ in range(MOST_BITS + 1)] for _ in range(1 << 11)]
    for weight in range(RADIUS + MOST_BITS + 1):
        words = np.array([sum(1 << b for b in bits) for bits in combinations(range(PART_BITS), weight)], np.int64)
        for word, syndrome in zip(words.tolist(), _syndromes(words).tolist(), strict=True):
            found[syndrome][max(0, weight - RADIUS)].append(word)
    return [[np.array(x, np.int64) for x in by_excess] for by_excess in found], _all_syndromes()


def anchor_offsets() -> tuple[list[list[np.ndarray]], np.ndarray]:
    """By syndrome: what to flip to reach the code words within 3, 4 and 5 bits; and the syndromes of all words."""
    return held_by_worker("anchors", _offsets)


def _parts(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = (1 << PART_BITS) - 1
    return prints & mask, prints >> PART_BITS & mask


def home_anchors(prints: np.ndarray) -> np.ndarray:
    """The pair of code words nearest to each fingerprint (signed longs)."""
    offsets, syndromes = anchor_offsets()
    nearest = np.array([by_excess[0][0] for by_excess in offsets])
    first, second = (part ^ nearest[syndromes[part]] for part in _parts(prints))
    return first << PART_BITS | second


def anchors(print_: int) -> np.ndarray:
    """All anchor pairs of one fingerprint, its home among them."""
    offsets, syndromes = anchor_offsets()
    first, second = _parts(print_)
    one, two = offsets[syndromes[first]], offsets[syndromes[second]]
    pairs = [((first ^ one[i])[:, None] << PART_BITS | (second ^ two[j])[None, :]).ravel()
             for i in range(MOST_BITS + 1) for j in range(MOST_BITS + 1 - i)]
    return np.concatenate(pairs)


def _home_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(home_anchors(batch.column(1).to_numpy())), *batch.columns],
                                         ["anchor", "node", "print"])


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, prints = (batch.column(k).to_numpy() for k in (0, 1))
        for k in range(0, len(nodes), 2000):
            found = [anchors(p) for p in prints[k:k + 2000].tolist()]
            sizes = [len(x) for x in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), pa.array(np.repeat(nodes[k:k + 2000], sizes)),
                 pa.array(np.repeat(prints[k:k + 2000], sizes))], ["anchor", "node", "print"])


def fingerprint_links(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the fingerprints connected by differences of up to 2 bits.

    ``nodes`` has one row per distinct fingerprint: ``node`` (long) and ``print`` (long).
    """
    rows = "anchor long, node long, print long"
    spread = nodes.select("node", "print").mapInArrow(_anchor_rows, rows)
    homes = stage(nodes.select("node", "print").mapInArrow(_home_rows, rows), "homes")
    crowded = stage(homes.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowded")
    calm = homes.join(crowded, "anchor", "left_anti").select(
        "anchor", F.col("node").alias("a"), F.col("print").alias("print_a"))
    # The copies are far more rows than their source's size tells the planner, so neither side may be broadcast.
    near = spread.join(calm.hint("merge"), "anchor").where(
        (F.col("a") < F.col("node")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("print_a"))) <= MOST_BITS)
    ).select("a", F.col("node").alias("b"))
    if crowded.isEmpty():
        return near
    members = spread.join(crowded, "anchor", "left_semi").select("node", "print").distinct()
    around = members.select("node", F.explode(F.array(F.col("print"), *[
        F.col("print").bitwiseXOR(F.lit(1 << k if k < 63 else -1 << 63)) for k in range(64)])).alias("word"))
    # Only 65 fingerprints lie within 1 bit of a word, so a window holds few rows and no side of a join is broadcast.
    least = F.min("node").over(Window.partitionBy("word"))
    return near.unionByName(around.select(least.alias("a"), F.col("node").alias("b")).where("a < b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most 2 bits; the component is the smallest document
    id that can be reached over links. Texts without words have fingerprint 0 and link like any other. Equal
    fingerprints meet in an aggregate first, so exact copies, however many, are one node of the graph.
    """
    prints = stage(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).withColumnRenamed(
        "fingerprint", "print"), "nodes")
    found = connected_components(fingerprint_links(nodes))
    # These tables grow with the documents and are small only as compressed files: no join here may broadcast one.
    classes = nodes.join(found.hint("merge"), "node", "left").select(
        F.col("print").alias("fingerprint"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates; all columns stay as they are."""
    dropped = stage(near_duplicates(docs, id_col=id_col, text_col=text_col).where(
        "doc_id != component_id").select(F.col("doc_id").alias("_dropped_id")), "dropped")
    return docs.join(dropped, docs[id_col] == dropped["_dropped_id"], "left_anti")


def near_duplicates_at(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(table_at(spark, base, "documents"))
