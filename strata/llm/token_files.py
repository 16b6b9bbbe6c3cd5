"""Token ids as Parquet files in document order, made for selective reads.

Ids are a list column with dictionary encoding (a vocabulary of 50,000 entries takes two bytes an id); document
ids and offsets are delta encoded. Row groups have a set size and pages few rows, and Parquet's page indexes
let a reader of a few documents, or of the metadata only, skip the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from strata.llm.byte_bpe import byte_letters
from strata.llm.texts import doc_batches, held_by_worker, id_and_text, small_batches, table_at
from strata.llm.tokenizer_files import ChunkIds, vocabulary_text
from strata.session import new_job_folder

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    # Ascending numbers: without a dictionary, version 2 pages store their differences.
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#shard_offset": "false",
}
# Words whose pieces are known without the tokenizer's own normalising and splitting: Latin letters, then perhaps
# one full stop or comma.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įıĲ-ňŊ-ɏ]+)([.,]?)")


class WordEncoder:
    """Ids of single words by the tokenizers library."""

    def __init__(self, vocabulary: str):
        # One thread: Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.stops = {stop: self._piece(stop) if stop else b"" for stop in ("", ".", ",")}

    def _piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = "".join(map(self.letters.__getitem__, piece.encode()))
        return np.array([token.id for token in self.model.tokenize(piece)], "<u4").tobytes()

    def many(self, words: list[str]) -> list[bytes]:
        out = []
        for word in words:
            plain = PLAIN_WORD.fullmatch(word)
            if plain:
                out.append(self._piece(plain[1].lower()) + self.stops[plain[2]])
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                out.append(np.array(ids, "<u4").tobytes())
        return out


def word_ids(vocabulary: str) -> ChunkIds:
    """Ids of words cut at spaces and line ends, remembered per Python worker.

    The vocabulary's tokenizer drops white space, so the ids of a text are those of its words in order.
    """
    return held_by_worker((WordEncoder, vocabulary), lambda: ChunkIds(WordEncoder(vocabulary).many))


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write every document's ids, closed by ``end_id``, below ``path`` in ascending order of document id.

    A null or empty text gives the end id alone; rows that repeat an id are all written, next to each other.
    An empty table gives files without rows. ``path`` must not exist yet.

    Columns: ``doc_id``, ``shard`` (the file's number in document order), ``shard_offset`` (ids before the
    document in its file), ``n_tokens`` and ``ids``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, offset, end = word_ids(sent.value), 0, int(end_id).to_bytes(4, "little")
        shard = TaskContext.get().partitionId()
        for batch in small_batches(batches):
            ids = [words.of(text.replace("\n", " ").split(" ")) + end for _, text in doc_batches([batch])]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.cumsum(sizes)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                             pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), shard, np.int32)), pa.array(offset + ends - sizes),
                 pa.array(sizes), lists], ["doc_id", "shard", "shard_offset", "n_tokens", "ids"])
            offset += int(ends[-1]) if len(ends) else 0

    # Sorted before encoding: choosing the ranges reads the input twice, and texts are cheap to read.
    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>").write.options(
        **PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of ``write_token_files`` with ``start``, the number of ids of all documents before each one.

    The start adds up file totals, one row per file; ids are read only if they are selected.
    """
    rows = spark.read.schema(
        "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>").parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total")).select(
        "shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    return rows.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("shard_offset")).alias("start"), "n_tokens", "ids")


@pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))


def token_file_digests_at(spark: SparkSession, base: str) -> DataFrame:
    """Write the documents' token files below the shared folder and report each document's place and checksum."""
    path = new_job_folder(spark, "tokens")
    write_token_files(table_at(spark, base, "documents"), path, vocabulary_text(VOCABULARY))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
