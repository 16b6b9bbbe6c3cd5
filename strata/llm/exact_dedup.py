"""Exact duplicates by sorting contents.

Sampled splitters deal the normalised texts out by range, each range is sorted (on disk where it must be), equal
texts end up next to each other, and comparing neighbours in full finds the groups; the smallest id of each stays.

A text with very many copies would fill one range. Texts that recur in a sample are therefore sorted by text and
a slice number, which splits their copies over many ranges; the slices' first rows are then compared in full
again. The sample decides only how rows are dealt out, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.texts import id_and_text, stage, table_at

SLICES = 64
SAMPLE_ROWS = 20_000
RECURS = 5
HEAD_LETTERS = 16


def one_space(text: Column) -> Column:
    """Every run of ASCII white space as one space; only runs that differ from that are touched."""
    return F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def recurring(texts: DataFrame) -> DataFrame:
    """Digests of texts seen ``RECURS`` times or more in a sample: at most ``SAMPLE_ROWS * 2 / RECURS`` rows."""
    share = min(1.0, SAMPLE_ROWS / max(1, texts.count()))
    sample = texts.sample(share, seed=1).limit(2 * SAMPLE_ROWS)
    return sample.groupBy(F.xxhash64("text").alias("digest")).count().where(F.col("count") >= RECURS).select("digest")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they agree after replacing each run of ASCII white space by one space. A null text counts
    as empty, and all empty texts are one group. Document ids must be unique; an empty table gives no rows.
    """
    texts = id_and_text(docs, id_col, text_col).select("doc_id", one_space(F.col("text")).alias("text"))
    often = stage(recurring(texts), "recurring")
    # Bounded by the sample, so its broadcast doesn't grow with the data.
    dealt = texts.withColumn("digest", F.xxhash64("text")).join(
        F.broadcast(often.withColumn("often", F.lit(True))), "digest", "left").select(
        "doc_id", "text", "digest", F.substring("text", 1, HEAD_LETTERS).alias("head"), F.when(F.col("often"), F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))).otherwise(
            F.lit(-1)).alias("slice"))
    copies = Window.partitionBy("head", "digest", "slice", "text")
    # The splitters pass through the driver, so ranges are cut by the texts' first letters and digests, which are
    # short. They keep equal texts of a slice together: the windows add a sort by whole texts but no exchange.
    found = dealt.repartitionByRange("head", "digest", "slice").select(
        "doc_id", "slice", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.first("doc_id").over(copies.orderBy("doc_id")).alias("first_id"),
        F.count(F.lit(1)).over(copies).alias("copies"), "text")
    found = stage(found.withColumn("text", F.when(
        (F.col("slice") >= 0) & (F.col("doc_id") == F.col("first_id")), F.col("text"))), "sorted")
    same = Window.partitionBy("text")
    slices = found.where(F.col("text").isNotNull()).select(
        "first_id", F.min("first_id").over(same).alias("least_id"), F.sum("copies").over(same).alias("all_copies"))
    return found.join(slices, "first_id", "left").select(
        "doc_id", F.coalesce("least_id", "first_id").alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"),
        (F.col("doc_id") == F.coalesce("least_id", "first_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``exact_groups`` doesn't keep; all columns stay as they are."""
    dropped = stage(exact_groups(docs, id_col, text_col).where(~F.col("kept")).select(
        F.col("doc_id").alias("_dropped_id")), "dropped")
    return docs.join(dropped, docs[id_col] == dropped["_dropped_id"], "left_anti")


def exact_groups_at(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_groups(table_at(spark, base, "documents"))


EXACT_GROUPS_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM t WINDOW w AS (PARTITION BY body)
"""
