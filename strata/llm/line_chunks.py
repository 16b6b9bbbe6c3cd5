"""Removing repeated blocks of lines, wherever they stand.

Texts are cut into chunks at borders that the content chooses: a line's hash decides whether the text is cut before
and behind it, whatever stands around it, so a block that moves keeps its borders. As in chunking by bytes, longer lines
are likelier to be chosen, and those of ``SURE_BORDER`` characters always are. Neighbouring pieces are joined to
overlapping chunks of at least ``LEAST_LINES`` lines and ``LEAST_TEXT`` characters: a short block still makes a whole
chunk, while closing brackets and other trivial lines don't. A rolling hash over the hashes of the lines finds chunks
that may recur. Those that do, compared byte for byte, keep their first place only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import (
    KeyFilter, doc_batches, id_and_text, later_places, range_hashes, signed, small_batches, stage, table_at,
    without_ranges,
)

LEAST_LINES = 2
LEAST_TEXT = 40
SURE_BORDER = 20


def chunk_borders(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places between lines where chunks may begin and end: both sides of every line that its hash chooses."""
    chosen = np.flatnonzero((hashes >> np.uint64(32)) % np.uint64(SURE_BORDER) < sizes.astype(np.uint64))
    return np.unique(np.concatenate([[0], chosen, chosen + 1, [len(hashes)]]))


def line_chunks(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first line and end of every chunk: the shortest one that begins, and that ends, at each border.

    Blank lines don't count, or a single line would recur as a chunk with the blank line next to it.
    """
    filled = np.array([k for k, line in enumerate(lines) if line.strip()], np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(lines[k].encode("utf-8", "surrogatepass")) for k in filled),
                         np.uint64, len(filled))
    sizes = np.fromiter((len(lines[k].strip()) for k in filled), np.int64, len(filled))
    borders, before = chunk_borders(hashes, sizes), np.concatenate([[0], np.cumsum(sizes)])
    held = before[borders]
    behind = borders.searchsorted(np.maximum(borders + LEAST_LINES, before.searchsorted(held + LEAST_TEXT)))
    ahead = borders.searchsorted(
        np.minimum(borders - LEAST_LINES, before.searchsorted(held - LEAST_TEXT, "right") - 1), "right") - 1
    begun, ended = behind < len(borders), ahead >= 0
    chunks = np.unique(np.concatenate([np.stack([borders[begun], borders[behind[begun]]], 1),
                                       np.stack([borders[ahead[ended]], borders[ended]], 1)]), axis=0)
    starts, ends = chunks[:, 0], chunks[:, 1]
    return range_hashes(hashes, starts, ends), filled[starts], filled[ends - 1] + 1


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``start``, ``end`` (lines) of every occurrence of a chunk but its first.

    Hashes are counted first. The content of chunks that may recur is then shuffled and compared in full. An
    occurrence that overlaps the first place, as in a line that stands three times in a row, begins behind it.
    """
    texts = id_and_text(docs, id_col, text_col)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_chunks(text.split("\n"))[0] for _, text in doc_batches([batch])]
            yield pa.RecordBatch.from_arrays([pa.array(signed(np.concatenate([np.empty(0, np.uint64), *found])))], ["key"])

    counted = texts.mapInArrow(keys, "key long").groupBy("key").count().where(F.col("count") > 1)
    sent = docs.sparkSession.sparkContext.broadcast(KeyFilter.build(counted, "key"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = []
            for doc_id, text in doc_batches([batch]):
                lines = text.split("\n")
                chunks, starts, ends = line_chunks(lines)
                seen = sent.value.has(chunks)
                out += [(doc_id, start, end, "\n".join(lines[start:end]))
                        for start, end in zip(starts[seen].tolist(), ends[seen].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in out], kind) for k, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["doc_id", "start", "end", "chunk"])

    places = stage(texts.mapInArrow(rows, "doc_id long, start long, end long, chunk string"), "chunks")
    return later_places(places, "chunk")


def cut_lines(text: str, ranges: list[tuple[int, int]]) -> str:
    lines = text.split("\n")
    for start, end in reversed(ranges):
        del lines[start:end]
    return "\n".join(lines)


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its text less repeated chunks: ``doc_id``, ``removed`` (lines) and ``text``.

    Null counts as empty. Single lines that recur, also between blank lines, stay as they are, and so do blocks of
    under 40 characters. Of a repeated block that begins or ends with lines of under 20 characters, some of these can
    stay. Rows with the same id are one document, so they aren't repeats of each other.
    """
    return without_ranges(docs, repeated_chunks(docs, id_col, text_col), cut_lines, id_col, text_col)


def remove_repeated_chunks_at(spark: SparkSession, base: str) -> DataFrame:
    """All documents less repeated blocks of lines."""
    return remove_repeated_chunks(table_at(spark, base, "documents"))
